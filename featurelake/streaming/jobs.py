"""Streaming jobs over bronze and page records.

The latest version per key is a streaming aggregation, ``max(struct(ingest_date, run_id,
raw_payload, ...))`` grouped by the key: Spark reduces each micro-batch on the map side
before the shuffle (so a hot key costs one row per input partition) and keeps one winner
per key in the checkpointed state store.  Because the greatest version wins, a backfill
row that arrives late but is older never displaces a newer winner, whatever the batch
boundaries.  In update mode each batch emits the keys whose winner changed; a
``foreachBatch`` sink merges them into snapshot tables.  Every sink step is idempotent
(replaying a batch after a restart gives the same tables), and snapshots are switched
atomically, so a stop at any point neither loses nor double counts rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featurelake.config import CHAPTERS, Product, Run
from featurelake.operators.merge import gold_projection, upsert
from featurelake.operators.metrics import quality_summary
from featurelake.operators.quality import QUARANTINED_STATUS
from featurelake.plans.refine import LATEST_COLUMNS, TAGGED_COLUMNS, in_scope, quarantine_rows, silver_rows, tag
from featurelake.sinks.tables import Lakehouse
from featurelake.sources.bronze import BRONZE_COLUMNS, BRONZE_SCHEMA
from featurelake.sources.pages import PAGES_SCHEMA
from featurelake.sinks.tables import materialize

ORDER = ["ingest_date", "run_id", "raw_payload"]


def bronze_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Bronze files as a stream, with the declared envelope schema."""
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path).select(*BRONZE_COLUMNS)


def pages_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Recorded page responses as a stream."""
    reader = spark.readStream.schema(PAGES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def winners(stream: DataFrame, product: Product = CHAPTERS) -> DataFrame:
    """The latest in-scope version per key, as a stateful streaming aggregation."""
    rest = [c for c in LATEST_COLUMNS if c not in ORDER and c != product.key]
    best = F.max(F.struct(*[F.col(c) for c in ORDER + rest])).alias("_w")
    return in_scope(stream, product).groupBy(product.key).agg(best).select(
        *[(F.col(product.key) if c == product.key else F.col(f"_w.{c}")).alias(c) for c in LATEST_COLUMNS]
    )


def _without_keys(rows: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not among the updates (NULL keys match)."""
    keys = updates.select(F.col(key).alias("_k")).distinct()
    return rows.join(keys, rows[key].eqNullSafe(keys["_k"]), "left_anti")


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           mode: str = "update", available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


class SilverStream:
    """Keeps silver, quarantine and the quality counters current as bronze rows arrive.

    State is one tagged row per key.  Each batch replaces the rows of the keys whose winner
    changed, in the state as well as in silver and quarantine, and appends one counter row.
    Only the hash buckets that hold such keys are written, and the counters read one narrow
    column of the state.
    """

    def __init__(self, lake: Lakehouse, run: Run):
        self.lake = lake
        self.run = run
        p = lake.product
        self.state_table = p.table(p.silver_layer, "_stream_state")
        self.counters_table = p.table(p.silver_layer, "_quality_counters")
        self.checkpoint = f"{lake.root}/_checkpoints/silver_stream"

    def _replace_keys(self, updates: DataFrame, table: str, shape: Callable[[DataFrame], DataFrame]) -> None:
        """Put ``shape(updates)`` in the place of the table's rows with the same keys."""
        key = self.lake.product.key
        if self.lake.exists(table) and self.lake.snapshots.buckets(table):
            self.lake.merge_snapshot(updates, table, lambda rows, new: _without_keys(rows, new, key).unionByName(shape(new)))
        else:
            self.lake.replace_snapshot(shape(updates), table, keyed=True)

    def merge_batch(self, updates: DataFrame, batch_id: int) -> None:
        p = self.lake.product
        tagged = materialize(tag(updates.select(*LATEST_COLUMNS)))  # read twice below
        self._replace_keys(tagged, self.state_table, lambda rows: rows)
        self._replace_keys(tagged, p.silver_table, lambda rows: silver_rows(rows, self.run))
        self._replace_keys(tagged, p.quarantine_table, lambda rows: quarantine_rows(rows, self.run))
        state = self.lake.spark.table(self.state_table)
        counters = quality_summary(state).select(F.lit(batch_id).cast("long").alias("batch_id"), "*")
        self.lake.append_table(counters, self.counters_table)

    def start(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        return _start(winners(stream, self.lake.product), self.merge_batch, self.checkpoint, available_now=available_now)

    def silver(self) -> DataFrame:
        return self.lake.spark.table(self.lake.product.silver_table).select(*TAGGED_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.lake.spark.table(self.lake.product.quarantine_table)

    def counters(self) -> DataFrame:
        """The counter row of the latest batch."""
        c = self.lake.spark.table(self.counters_table)
        last = c.agg(F.max("batch_id").alias("batch_id"))
        return c.join(last, "batch_id").dropDuplicates(["batch_id"]).drop("batch_id")


class GoldStream:
    """Merges each batch of changed winners that pass the rules into the gold table."""

    def __init__(self, lake: Lakehouse, run: Run):
        self.lake = lake
        self.run = run
        self.checkpoint = f"{lake.root}/_checkpoints/gold_stream"

    def merge_batch(self, updates: DataFrame, batch_id: int) -> None:
        p = self.lake.product
        accepted = tag(updates.select(*LATEST_COLUMNS)).where(F.col("dq_status") != QUARANTINED_STATUS)
        self.lake.merge_snapshot(gold_projection(accepted, self.run.at), p.gold_table, upsert)

    def start(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        if not self.lake.exists(self.lake.product.gold_table):
            raise RuntimeError("the gold table must exist before merging into it")
        return _start(winners(stream, self.lake.product), self.merge_batch, self.checkpoint, available_now=available_now)


def row_key(columns: list[str]) -> Column:
    """A 256-bit digest of all columns, NULL-aware, to keep dedupe state small."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256)


class DedupeStream:
    """Emits each distinct bronze row the first time it arrives, never again.

    The state store remembers a digest per distinct row (not the row itself) across
    batches and restarts; the Parquet sink is exactly-once through its commit log.  No
    watermark is used, since backfill rows may arrive arbitrarily late.
    """

    def __init__(self, lake: Lakehouse):
        self.lake = lake
        self.output = f"{lake.root}/bronze_distinct"
        self.checkpoint = f"{lake.root}/_checkpoints/bronze_dedupe"

    def start(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        cols = stream.columns
        distinct = stream.withColumn("_row", row_key(cols)).dropDuplicates(["_row"]).drop("_row")
        writer = distinct.writeStream.format("parquet").outputMode("append").option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start(self.output)

    def rows(self) -> DataFrame:
        return self.lake.spark.read.schema(BRONZE_SCHEMA).parquet(self.output).select(*BRONZE_COLUMNS)


class PagesStream:
    """Lands fetch scans into bronze as their page records arrive.

    Records are buffered in a pages table; after each batch, scans that read cleanly to
    their end are landed through the lakehouse's landing ledger, which lands each scan exactly
    once, also when a batch is replayed after a restart.  Records of a landed scan that arrive
    later are ignored.  A scan with a bad or missing page waits, as a good record of that page
    may still arrive.

    Only a scan with records in a batch can become complete by it.  The buffer is therefore
    partitioned by a hash of the scan, and a batch reads back the parts and scans that it has
    records of, however many others wait.
    """

    #: Parts of the page buffer.
    PARTS = 64

    def __init__(self, lake: Lakehouse):
        self.lake = lake
        p = lake.product
        self.buffer_table = p.table(p.bronze_layer, "_page_buffer")
        self.landed_table = p.table(p.bronze_layer, "_landed_scans")
        self.checkpoint = f"{lake.root}/_checkpoints/pages_stream"

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        from featurelake.plans.jobs import ingest
        from featurelake.sources.pages import counted_pages, scan_reads

        spark = self.lake.spark
        records = materialize(batch.select(*PAGES_SCHEMA.names, F.pmod(F.xxhash64("scan_id"), F.lit(self.PARTS)).cast("int").alias("part")))
        arrived = materialize(records.select("scan_id", "part").distinct())
        self.lake.append_history(records, self.buffer_table, ("part",))
        parts = [row.part for row in arrived.select("part").distinct().collect()]
        pending = spark.table(self.buffer_table).where(F.col("part").isin(parts)).join(arrived.select("scan_id"), "scan_id", "left_semi")
        if self.lake.exists(self.landed_table):
            pending = pending.join(spark.table(self.landed_table).select("scan_id"), "scan_id", "left_anti")
        pending = pending.select(*PAGES_SCHEMA.names)
        counted = counted_pages(pending)
        _, scans = scan_reads(pending, counted)
        clean = materialize(scans.where("reason IS NULL").select("scan_id"))
        ingest(self.lake, pending.join(clean, "scan_id", "left_semi"))
        self.lake.append_table(clean.withColumn("batch_id", F.lit(batch_id).cast("long")), self.landed_table)

    def start(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        return _start(stream, self.merge_batch, self.checkpoint, mode="append", available_now=available_now)
