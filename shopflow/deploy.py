"""Ship this package to the Python workers of a Spark application.

The FarmHash UDF and the model client run in Python workers, which must be able
to import ``shopflow``. When the package is not installed on the executors, it
is zipped once per application and added with ``addPyFile``, which serves the
archive from Spark's driver to every executor, whatever storage the jobs use.
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_to_workers(spark: SparkSession | None = None) -> None:
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="shopflow-package-"), "shopflow"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="shopflow")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
