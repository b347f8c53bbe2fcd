"""Catalog tables for the bronze, silver and gold layers.

Bronze is an append-only, partitioned Parquet table; an append may add columns, which older
rows read as NULL.  Silver, quarantine and gold are snapshots (see ``versions``): their names
always show one complete version, and a merge into a keyed one rewrites only the hash buckets
that it changes.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from featurelake.config import CHAPTERS, Product
from featurelake.sinks.versions import Combine, Snapshots, quoted, show_view

#: Whether Spark deletes a query's shuffle files when the query ends, not when its plan is garbage-collected.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def workspace_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without the setting gets a scratch folder (as in tests); a cluster
    session without it is refused, since a machine-local folder is not shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="featurelake-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared workspace folder and read it back.

    Later steps read the stored columns they need instead of recomputing the plan, Spark
    knows the true size of the stored rows when it picks a join, and a lost executor only
    costs re-reading them.  The shuffle files behind them are dropped at once, so the steps of a
    long job do not add up on disk.  The folder goes away when the session's JVM ends.
    """
    spark = df.sparkSession
    path = f"{workspace_root(spark)}/materialized-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder in the shared workspace for files that tasks write themselves.

    Like materialised rows, it goes away when the session's JVM ends.
    """
    path = f"{workspace_root(spark)}/{name}-{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path


class Lakehouse:
    """The product's tables under one storage root."""

    def __init__(self, spark: SparkSession, root: str, product: Product = CHAPTERS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.product = product
        self.snapshots = Snapshots(spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession, product: Product = CHAPTERS) -> "Lakehouse":
        """A fresh, isolated set of tables under the workspace root, with unique layer names."""
        tag = uuid.uuid4().hex[:10]
        return cls(spark, f"{workspace_root(spark)}/featurelake-{tag}", product.with_layers(f"_{tag}"))

    # ---- naming and existence -------------------------------------------------------
    def _layer_of(self, table: str) -> str:
        return table.split(".")[0]

    def _location(self, table: str) -> str:
        return f"{self.root}/{table.replace('.', '/')}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(table)

    def ensure_layer(self, table: str) -> None:
        layer = self._layer_of(table)
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{layer}` LOCATION '{self.root}/{layer}'")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(table)

    def refresh(self, table: str) -> None:
        """Drop this session's cached file listing of a table after a write.

        A write may run in another session (a streaming ``foreachBatch`` batch belongs to a
        clone of the session), whose cache invalidation does not reach this one.
        """
        self.spark.catalog.refreshTable(table)

    # ---- declared tables ------------------------------------------------------------
    def declare_history(self, table: str, schema: StructType, partition_by: tuple[str, ...]) -> None:
        """Create a typed, empty, partitioned history if missing."""
        self.ensure_layer(table)
        if not self.exists(table):
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            parts = ", ".join(f"`{c}`" for c in partition_by)
            self.spark.sql(f"CREATE TABLE {quoted(table)} ({cols}) USING parquet PARTITIONED BY ({parts}) LOCATION '{self._location(table)}'")

    def declare_snapshot(self, table: str, schema: StructType, comments: dict[str, str] | None = None,
                         keyed: bool = False, replace: bool = False) -> None:
        """Create a typed, empty snapshot if missing; emptying an existing one is opt-in."""
        self.ensure_layer(table)
        if replace or not self.exists(table):
            fields = [StructField(f.name, f.dataType, metadata={"comment": comments[f.name]} if f.name in (comments or {}) else None) for f in schema.fields]
            self.snapshots.declare(table, StructType(fields), self.product.buckets if keyed else None)

    # ---- append-only history ----------------------------------------------------------
    @property
    def history_table(self) -> str:
        """The table that holds the bronze history: the product's own, or the one it was moved to."""
        return self.snapshots.version(self._history_pointer) or self.product.bronze_table

    @property
    def _history_pointer(self) -> str:
        return self.product.table(self.product.bronze_layer, "_history")

    def new_history_table(self, storage: str) -> str:
        """An unused table name for a history in another storage format."""
        return self.product.table(self.product.bronze_layer, f"_{storage}_{uuid.uuid4().hex[:8]}")

    def use_history(self, table: str) -> None:
        """Let readers and landings use this history table from now on."""
        show_view(self.spark, self._history_pointer, table, self.table(table).columns)

    def append_history(self, df: DataFrame, table: str, partition_by: tuple[str, ...] = ("ingest_date",),
                       storage: str = "parquet") -> None:
        """Append rows, creating the partitioned table in the format ``storage`` on first use.

        New columns are added to the table first (older rows read them as NULL); a column
        whose type differs from the table's fails before anything is written.
        """
        self.ensure_layer(table)
        if not self.exists(table):
            (df.write.format(storage).option("timeZone", "UTC").partitionBy(*partition_by)
             .option("path", self._location(table)).saveAsTable(table))
            self.refresh(table)
            return
        self.evolve_schema(table, df.schema)
        current = self.spark.table(table)
        aligned = df.select(
            *[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in current.schema.fields]
        )
        aligned.write.insertInto(table)
        self.refresh(table)

    def evolve_schema(self, table: str, incoming: StructType) -> None:
        existing = {f.name: f.dataType for f in self.spark.table(table).schema.fields}
        clashes = [f.name for f in incoming.fields if f.name in existing and existing[f.name] != f.dataType]
        if clashes:
            raise ValueError(f"type of existing columns cannot change in {table}: {clashes}")
        new = [f for f in incoming.fields if f.name not in existing]
        if new:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
            self.spark.sql(f"ALTER TABLE {quoted(table)} ADD COLUMNS ({cols})")

    # ---- landing ledger -----------------------------------------------------------------
    @property
    def ledger_table(self) -> str:
        return self.product.table(self.product.bronze_layer, "_landings")

    def append_table(self, df: DataFrame, table: str) -> None:
        """Append to a plain (unpartitioned) table, creating it on first use."""
        self.ensure_layer(table)
        if not self.exists(table):
            df.write.format("parquet").option("path", self._location(table)).saveAsTable(table)
        else:
            df.select(*self.spark.table(table).columns).write.insertInto(table)
        self.refresh(table)

    def without_landed_scans(self, rows: DataFrame) -> DataFrame:
        """Drop rows of scans the ledger already records as landed."""
        if not self.exists(self.ledger_table):
            return rows
        landed = self.spark.table(self.ledger_table).where(F.col("state") == "landed").select("scan_id")
        return rows.join(landed, "scan_id", "left_anti")

    def land(self, runs: DataFrame, rows: DataFrame, table: str, partition_by: tuple[str, ...]) -> None:
        """Append a landing to a history table under the ledger's two-step protocol.

        ``runs`` holds ``scan_id, run_id`` of every scan landing now.  The ledger first
        records them as started, then the rows are appended, then the runs are recorded as
        landed.  Readers of the history (``bronze()``) hide runs that started but never
        landed, so a landing stopped midway is never visible and is simply redone.
        """
        runs = materialize(runs)
        entry = F.current_timestamp().alias("at")
        self.append_table(
            runs.select("scan_id", "run_id", F.lit("started").alias("state"), F.lit(None).cast("long").alias("rows"), entry),
            self.ledger_table,
        )
        self.append_history(rows, table, partition_by)
        counts = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"))
        landed = runs.join(counts, "run_id", "left").select(
            "scan_id", "run_id", F.lit("landed").alias("state"), F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"), entry
        )
        self.append_table(landed, self.ledger_table)

    def bronze(self) -> DataFrame:
        """The visible bronze history: every row except those of unfinished landings."""
        from featurelake.sources.bronze import BRONZE_COLUMNS

        t = self.spark.table(self.history_table)
        cols = [c for c in BRONZE_COLUMNS if c in t.columns] + [c for c in t.columns if c not in BRONZE_COLUMNS]
        t = t.select(*cols)
        if not self.exists(self.ledger_table):
            return t
        ledger = self.spark.table(self.ledger_table)
        unfinished = ledger.where(F.col("state") == "started").select("run_id").join(
            ledger.where(F.col("state") == "landed").select("run_id"), "run_id", "left_anti"
        )
        return t.join(unfinished, "run_id", "left_anti").select(*cols)

    # ---- snapshots --------------------------------------------------------------------
    def replace_snapshot(self, df: DataFrame, table: str, keyed: bool = False) -> None:
        """Replace a table's rows and columns at once, when the new ones are completely written.

        ``keyed`` divides the rows into buckets of the product's key, for later merges.
        """
        self.ensure_layer(table)
        self.snapshots.replace(table, df, self.product.key if keyed else None, self.product.buckets)

    def merge_snapshot(self, changes: DataFrame, table: str, combine: Combine) -> None:
        """Merge changes into a keyed table, rewriting only the buckets that hold their keys.

        ``combine(rows, changes)`` makes the new rows of those buckets from their current ones.
        """
        self.snapshots.merge(table, materialize(changes), self.product.key, combine)

    def write_quarantine(self, df: DataFrame, table: str, skip_empty: bool = False) -> bool:
        """Replace the quarantine snapshot, also with no rows unless ``skip_empty``.

        Returns whether the table was written.
        """
        if skip_empty and self.exists(table) and df.isEmpty():
            return False
        self.replace_snapshot(df, table)
        return True

    # ---- the consumer view ------------------------------------------------------------
    def publish_view(self, view: str, table: str, columns: list[str]) -> None:
        """Create the view over these columns of the table, or point it at them; later merges show through."""
        self.ensure_layer(view)
        show_view(self.spark, view, table, columns)
