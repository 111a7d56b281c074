"""All models in one database per layer: views for staging and intermediate models, tables for the marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.plans import views
from shopflow.plans.jobs import MARTS, write_marts
from shopflow.plans.models import RawTables


def build_layered_warehouse(spark: SparkSession, models: RawTables, target_dir: str, staging: str = "staging",
                            intermediate: str = "intermediate", marts: str = "marts") -> DataFrame:
    """Publish the fifteen models and report layer, model, kind, column names and rows of each.

    Databases are created if absent. Views store no rows and follow the raw tables at once; the
    mart tables, whose files lie under ``target_dir``, are replaced by every run.
    """
    layers = {"staging": staging, "intermediate": intermediate}
    for database in (staging, intermediate, marts):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in views.STAGING:
        spark.sql(f"CREATE OR REPLACE VIEW {staging}.{name} AS {views.staging_sql(models, name)}")
    for name, text in views.INTERMEDIATE.items():
        spark.sql(f"CREATE OR REPLACE VIEW {intermediate}.{name} AS {text.format(**layers)}")
    write_marts(spark, models, target_dir, marts)

    published = [(staging, n, "view") for n in views.STAGING] + [(intermediate, n, "view") for n in views.INTERMEDIATE]
    published += [(marts, n, "table") for n in MARTS]
    rows = []
    for database, name, kind in published:
        table = spark.table(f"{database}.{name}")
        rows.append(table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(database).alias("layer"), F.lit(name).alias("model"), F.lit(kind).alias("kind"),
            F.array(*map(F.lit, table.columns)).alias("column_names"), "row_count"))
    return reduce(DataFrame.unionByName, rows)
