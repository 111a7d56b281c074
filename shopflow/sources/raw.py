"""Readers for the raw tables.

Every reader returns the declared columns and types, whatever else a file holds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopflow.sources.schemas import RAW_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of a raw table stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def source_scan(spark: SparkSession, base_dir: str, name: str, location: str | None = None,
                allow_missing: bool = False) -> DataFrame:
    """Read one raw table with its declared columns and types.

    ``location`` is a path, or a catalog name if there is no slash in it. Files are read with the
    declared schema. A missing column raises, since a model over NULLs would be silently
    wrong. With ``allow_missing`` it comes back as NULLs of its type; ``missing_columns`` names it.
    """
    fields = RAW_SCHEMAS[name].fields
    location = location or table_path(base_dir, name)
    if "/" in location:
        present = set(spark.read.parquet(location).columns)
        df = spark.read.schema(StructType([f for f in fields if f.name in present])).parquet(location)
    else:
        df = spark.table(location)
    missing = [f.name for f in fields if f.name not in df.columns]
    if missing and not allow_missing:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")
    return df.select(*[(F.lit(None) if f.name in missing else F.col(f.name)).cast(f.dataType).alias(f.name)
                       for f in fields])


def missing_columns(spark: SparkSession, base_dir: str, name: str) -> list[str]:
    """Declared columns absent from the stored table, sorted ascending."""
    present = set(spark.read.parquet(table_path(base_dir, name)).columns)
    return sorted(f.name for f in RAW_SCHEMAS[name].fields if f.name not in present)


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read several raw tables at once, keyed by name."""
    return {n: source_scan(spark, base_dir, n) for n in names}


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Asked of the storage that holds the path, whatever its scheme."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    storage = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return storage.getFileStatus(target).isDirectory()


def stream_source(spark: SparkSession, base_dir: str, name: str, max_bytes: int = 1 << 30) -> DataFrame:
    """Read a raw table as a file stream with its declared schema.

    The table may be a single file or a folder of files; new files that appear
    under the same name are picked up by later micro-batches. A batch takes files up to
    ``max_bytes`` bytes, so that what it reads of other tables serves many rows.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option("maxBytesPerTrigger", max_bytes)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
