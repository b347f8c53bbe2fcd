"""A Spark session configured the way the refinery expects."""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "featurelake",
                  driver_memory: str = "8g") -> SparkSession:
    """A local session for development and tests: UTC clock, adaptive execution, no UI.

    In local mode the driver JVM runs every task, so its heap is the executors' memory.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by Python workers, once per SparkContext.

    Pandas UDFs and the paged data source run package code on the executors; when the
    package is not installed there, it is zipped on the driver and distributed with
    ``addPyFile``, as ``spark-submit --py-files`` would.
    """
    import os
    import tempfile
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="featurelake-pyfiles-")
    archive = os.path.join(folder, "featurelake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
