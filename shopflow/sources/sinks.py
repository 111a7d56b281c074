"""Sinks: replaced tables and the partitioned append-only attempt log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shopflow.functions.text import utc_date
from shopflow.sources.schemas import ATTEMPT_LOG, EXTRACTION_ATTEMPTS


def sink_replace_table(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name``, replacing the whole table; return it read back.

    With a location the table's files live there (a shared folder on a cluster);
    otherwise under the session's warehouse folder.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


FILES_PER_DAY = 8


def _log_exists(spark: SparkSession, location: str) -> bool:
    try:
        spark.read.schema(ATTEMPT_LOG).parquet(location).limit(0).collect()
        return True
    except AnalysisException:
        return False


def read_attempt_log(spark: SparkSession, location: str) -> DataFrame:
    """The attempt log with its 13 columns; extracted_date comes from the partition folders."""
    return spark.read.schema(ATTEMPT_LOG).parquet(location).select(*ATTEMPT_LOG.fieldNames())


def attempt_log_create(spark: SparkSession, location: str) -> DataFrame:
    """Create the attempt log if absent (partitioned by extracted_date); keep existing rows."""
    if not _log_exists(spark, location):
        empty = spark.createDataFrame([], ATTEMPT_LOG)
        empty.write.mode("append").partitionBy("extracted_date").parquet(location)
    return read_attempt_log(spark, location)


def as_log_rows(attempts: DataFrame) -> DataFrame:
    """Attempt rows in log column order with extracted_date = UTC day of extracted_at."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in EXTRACTION_ATTEMPTS.fields]
    return attempts.select(*cols, utc_date("extracted_at").alias("extracted_date"))


def write_log(rows: DataFrame, location: str, deal: bool = True) -> None:
    """Append rows in log columns to their day partitions, clustered by ticket and status.

    Rows are sorted within each write task so every file holds runs of the same
    ticket and status, which keeps Parquet min/max statistics selective for
    readers that filter on them. Each day gets at most FILES_PER_DAY files per write. A write error propagates and fails the job.
    A small batch that lies in few files already is written without ``deal``, as it is split.
    """
    spread = F.pmod(F.xxhash64("ticket_id"), F.lit(FILES_PER_DAY))
    dealt = rows.repartition("extracted_date", spread) if deal else rows
    ordered = dealt.sortWithinPartitions("extracted_date", "ticket_id", "status")
    ordered.write.mode("append").partitionBy("extracted_date").parquet(location)


def attempt_log_append(attempts: DataFrame, location: str, deal: bool = True) -> None:
    """Append attempt rows to the log, in the partition of their UTC day."""
    write_log(as_log_rows(attempts), location, deal)
