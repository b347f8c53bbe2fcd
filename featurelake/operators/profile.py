"""Profiles of the bronze history: versions, changes, keys, payload health and volumes.

All of these are aggregates or joins keyed by the business key, a run or a value, planned
with partial aggregation before the shuffle so that a hot key (such as a placeholder ID
shared by many features) is pre-aggregated on the map side instead of landing whole in one
task.  Per-key windows only run after a reduction that bounds each key's rows by the number
of runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from featurelake.functions.json import is_json_object, parse_object, payload_kind, with_parsed
from featurelake.functions.text import nfc
from featurelake.operators.quality import rule_coordinates
from featurelake.sinks.tables import materialize

VERSION_COLUMNS = ["chapter_id", "chapter_name", "city", "state_code", "longitude", "latitude"]
CHANGE_COLUMNS = ["chapter_name", "city", "state_code", "longitude", "latitude"]


def _keyed(df: DataFrame, key: str = "chapter_id") -> DataFrame:
    return df.where(F.col(key).isNotNull() & (F.col(key) != ""))


def _strip(c: Column) -> Column:
    """Remove leading and trailing white space (any Unicode white space, not only ' ')."""
    return F.regexp_replace(c, r"^(?U)\s+|(?U)\s+$", "")


def normalized_key(key: Column) -> Column:
    """A key without outer white space and in upper case."""
    return F.upper(_strip(key))


def version_history(scoped: DataFrame) -> DataFrame:
    """Every distinct attribute version of a key with when it was first and last landed."""
    return _keyed(scoped).groupBy(*VERSION_COLUMNS).agg(
        F.min("ingest_date").alias("first_seen"),
        F.max("ingest_date").alias("last_seen"),
        F.countDistinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("rows"),
    )


def change_log(scoped: DataFrame) -> DataFrame:
    """Per key and run, the attributes that changed since the key's previous run."""
    per_run = Window.partitionBy("chapter_id", "run_id").orderBy(F.col("raw_payload").desc())
    one = (
        _keyed(scoped)
        .withColumn("_rn", F.row_number().over(per_run))
        .where("_rn = 1")
        .select("chapter_id", "run_id", "ingest_date", *CHANGE_COLUMNS)
    )
    runs = Window.partitionBy("chapter_id").orderBy("ingest_date", "run_id")
    prev = one.select(
        "chapter_id",
        "run_id",
        "ingest_date",
        F.row_number().over(runs).alias("_n"),
        *[F.col(c).alias(f"cur_{c}") for c in CHANGE_COLUMNS],
        *[F.lag(c).over(runs).alias(f"prev_{c}") for c in CHANGE_COLUMNS],
    )
    changed = F.filter(
        F.array(*[F.when(~F.col(f"cur_{c}").eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in CHANGE_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    return (
        prev.where(F.col("_n") > 1)
        .select("chapter_id", "run_id", "ingest_date", changed.alias("changed"))
        .where(F.size("changed") > 0)
    )


def presence(scoped: DataFrame, gold: DataFrame) -> DataFrame:
    """Each key's lifetime in the feed and whether the published table holds it."""
    life = _keyed(scoped).groupBy("chapter_id").agg(
        F.min("ingest_date").alias("first_seen"),
        F.max("ingest_date").alias("last_seen"),
        F.countDistinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("rows"),
    )
    published = gold.select("chapter_id").where(F.col("chapter_id").isNotNull()).distinct().withColumn("in_gold", F.lit(True))
    return life.join(published, "chapter_id", "left").select(
        "chapter_id", "first_seen", "last_seen", "runs", "rows", F.coalesce(F.col("in_gold"), F.lit(False)).alias("in_gold")
    )


def key_variants(flat: DataFrame) -> DataFrame:
    """Raw keys that differ from another raw key only in case or surrounding white space."""
    per_key = (
        flat.where(F.col("chapter_id").isNotNull())
        .groupBy("chapter_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized", normalized_key(F.col("chapter_id")))
    )
    n = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return per_key.withColumn("_n", n).where("_n > 1").select("normalized", "chapter_id", "rows")


def object_id_conflicts(flat: DataFrame) -> DataFrame:
    """Object IDs tied to several keys, and keys tied to several object IDs."""
    pairs = (
        flat.where(F.col("source_object_id").isNotNull() & F.col("chapter_id").isNotNull())
        .groupBy("source_object_id", "chapter_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def side(value: str, kind: str) -> DataFrame:
        return (
            pairs.groupBy(value)
            .agg(F.count(F.lit(1)).alias("linked"), F.sum("n").alias("rows"))
            .where("linked > 1")
            .select(F.lit(kind).alias("kind"), F.col(value).alias("value"), "linked", "rows")
        )

    return side("source_object_id", "object_many_keys").unionByName(side("chapter_id", "key_many_objects"))


def city_spelling_variants(flat: DataFrame) -> DataFrame:
    """Cities of one key that differ only in Unicode form, case or surrounding white space.

    The NFC step is the one Python step; it runs in Arrow batches on distinct (key, city)
    pairs only, after the rows have been counted.
    """
    per_city = (
        _keyed(flat)
        .where(F.col("city").isNotNull())
        .groupBy("chapter_id", "city")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized", F.lower(_strip(nfc(F.col("city")))))
    )
    n = F.count(F.lit(1)).over(Window.partitionBy("chapter_id", "normalized"))
    return per_city.withColumn("_n", n).where("_n > 1").select("chapter_id", "normalized", "city", "rows")


_ATTRIBUTE_MAP = StructType([StructField("attributes", MapType(StringType(), StringType()))])


def attribute_key_drift(bronze: DataFrame) -> DataFrame:
    """Per attribute name: rows carrying it, rows whose last value is null, first and last seen.

    A name repeated inside one payload counts once, with its last value.
    """
    parsed = parse_object(F.col("raw_payload"), _ATTRIBUTE_MAP)
    entries = F.map_entries(F.col("_p.attributes"))
    last_null = F.transform(
        F.array_distinct(F.map_keys(F.col("_p.attributes"))),
        lambda k: F.struct(
            k.alias("attribute"),
            F.element_at(F.filter(entries, lambda e: e["key"] == k), -1)["value"].isNull().alias("is_null"),
        ),
    )
    rows = (
        with_parsed(bronze.select("ingest_date", "raw_payload"), parsed, "_p")
        .where(F.col("_p.attributes").isNotNull())
        .select("ingest_date", F.explode(last_null).alias("a"))
    )
    return rows.groupBy(F.col("a.attribute").alias("attribute")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("a.is_null"), 1).otherwise(0)), F.lit(0)).cast("long").alias("null_rows"),
        F.min("ingest_date").alias("first_seen"),
        F.max("ingest_date").alias("last_seen"),
    )


def parse_failures(bronze: DataFrame) -> DataFrame:
    """Rows whose payload is not a JSON object, with the kind of failure."""
    rows = with_parsed(bronze.select("run_id", "ingest_date", "raw_payload"), is_json_object(F.col("raw_payload")), "_p")
    kind = payload_kind(F.col("raw_payload"), F.col("_p"))
    return rows.select("run_id", "ingest_date", "raw_payload", kind.alias("kind")).where(F.col("kind") != "object")


def exact_duplicates(bronze: DataFrame, columns: list[str]) -> DataFrame:
    """Rows stored more than once (all columns equal, NULL equal to NULL) with their copies."""
    return bronze.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


def payload_digest(c: str = "raw_payload") -> Column:
    """SHA-256 of a payload: 32 bytes stand in for the text wherever only equality matters.

    Distinct counts and set comparisons then shuffle digests instead of whole payloads; a
    collision among 256-bit digests is not a practical concern at any data size.
    """
    return F.sha2(F.col(c), 256)


def _before(a: str, b: str) -> Column:
    """Run ``a`` lands before run ``b``: smaller (ingest_date, run_id)."""
    return (F.col(f"{a}_ingest_date") < F.col(f"{b}_ingest_date")) | (
        (F.col(f"{a}_ingest_date") == F.col(f"{b}_ingest_date")) & (F.col(f"{a}_run_id") < F.col(f"{b}_run_id"))
    )


def _side(runs: DataFrame, prefix: str) -> DataFrame:
    return runs.select(*[F.col(c).alias(f"{prefix}_{c}") for c in runs.columns])


def _shared(pairs: DataFrame, sets: DataFrame, left: str, right: str) -> DataFrame:
    """Payloads the two runs of each pair have in common."""
    one = pairs.select(left, right).join(sets.withColumnRenamed("run_id", left), left)
    both = one.join(sets.withColumnRenamed("run_id", right), [right, "raw_payload"])
    return both.groupBy(left, right).agg(F.count(F.lit(1)).alias("shared"))


def duplicate_landings(bronze: DataFrame) -> DataFrame:
    """Pairs of runs whose sets of distinct payloads are equal and non-empty.

    Runs are grouped by a set fingerprint (size and two independent hash sums, equi-join
    keys).  Each run is then checked once against its group's representative by joining the
    two sets on the payload digest, which costs the size of the run's set: the check stays
    linear however many runs repeat one landing.  Pairs are generated only within verified
    groups, and that many pairs is the output itself.  Runs whose fingerprint collides with
    a different set fall back to a pairwise check among themselves.
    """
    sets = bronze.select("run_id", payload_digest().alias("raw_payload")).distinct()
    h1 = F.xxhash64("raw_payload").cast("decimal(38,0)")
    h2 = F.hash("raw_payload").cast("decimal(38,0)")
    prints = sets.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("payloads"), F.sum(h1).alias("fp1"), F.sum(h2).alias("fp2")
    )
    first_date = bronze.groupBy("run_id").agg(F.min("ingest_date").alias("ingest_date"))
    fingerprint = ["payloads", "fp1", "fp2"]
    runs = prints.join(first_date, "run_id")
    reps = runs.groupBy(*fingerprint).agg(F.min("run_id").alias("rep"))
    members = runs.join(reps, fingerprint)
    shared = _shared(members.withColumnRenamed("run_id", "member"), sets, "member", "rep")
    checked = members.join(shared.withColumnRenamed("member", "run_id"), ["run_id", "rep"], "left")
    checked = materialize(checked)
    verified = checked.where(F.col("shared") == F.col("payloads")).drop("shared")
    stragglers = checked.where(F.col("shared").isNull() | (F.col("shared") != F.col("payloads"))).drop("shared", "rep")

    a, b = _side(verified, "a"), _side(verified, "b")
    same_class = a.join(b, F.col("a_rep") == F.col("b_rep")).where(_before("a", "b") & (F.col("a_payloads") > 0))

    sa, sb = _side(stragglers, "a"), _side(stragglers, "b")
    maybe = sa.join(sb, [F.col(f"a_{c}") == F.col(f"b_{c}") for c in fingerprint]).where(
        _before("a", "b") & (F.col("a_payloads") > 0)
    )
    confirmed = maybe.join(
        _shared(maybe.select(F.col("a_run_id").alias("l"), F.col("b_run_id").alias("r")), sets, "l", "r")
        .withColumnRenamed("l", "a_run_id")
        .withColumnRenamed("r", "b_run_id"),
        ["a_run_id", "b_run_id"],
    ).where(F.col("shared") == F.col("a_payloads"))

    cols = [
        F.col("a_run_id").alias("first_run"),
        F.col("b_run_id").alias("second_run"),
        F.col("a_ingest_date").alias("first_ingest_date"),
        F.col("b_ingest_date").alias("second_ingest_date"),
        F.col("a_payloads").alias("payloads"),
    ]
    return same_class.select(*cols).unionByName(confirmed.select(*cols))


def run_inventory(coded_rows: DataFrame, parsed_ok: Column) -> DataFrame:
    """Per run: size, distinct payloads, unparsable payloads, in-scope rows and keys."""
    scoped = F.col("state_code").isNotNull()
    return coded_rows.groupBy("run_id").agg(
        F.min("ingest_date").alias("ingest_date"),
        F.min("source_url").alias("source_url"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(payload_digest()).alias("distinct_payloads"),
        F.coalesce(F.sum(F.when(~parsed_ok, 1).otherwise(0)), F.lit(0)).cast("long").alias("unparsed"),
        F.coalesce(F.sum(F.when(scoped, 1).otherwise(0)), F.lit(0)).cast("long").alias("in_scope"),
        F.countDistinct(F.when(scoped, F.col("chapter_id"))).alias("distinct_chapters"),
    )


def state_spellings(coded_rows: DataFrame) -> DataFrame:
    """Every raw state spelling with its code and row count."""
    return coded_rows.groupBy("state", "state_code").agg(F.count(F.lit(1)).alias("rows")).select("state", "state_code", "rows")


def scope_drops(coded_rows: DataFrame, parsed_ok: Column) -> DataFrame:
    """Rows the scope drops, by reason and raw state."""
    reason = (
        F.when(~parsed_ok, F.lit("unparsed"))
        .when(F.col("state").isNull(), F.lit("state_missing"))
        .otherwise(F.lit("out_of_scope"))
    )
    return (
        coded_rows.where(F.col("state_code").isNull())
        .select(reason.alias("reason"), F.when(reason == "out_of_scope", F.col("state")).alias("state"))
        .groupBy("reason", "state")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def null_key_collapse(scoped: DataFrame) -> DataFrame:
    """Rows with a NULL or '' key before deduplication, and how many survive it (0 or 1)."""
    is_null = F.col("chapter_id").isNull()
    is_empty = F.col("chapter_id") == ""

    def n(c: Column) -> Column:
        return F.coalesce(F.sum(F.when(c, 1).otherwise(0)), F.lit(0)).cast("long")

    agg = scoped.where(is_null | is_empty).agg(
        n(is_null).alias("null_rows"),
        F.countDistinct(F.when(is_null, F.col("run_id"))).alias("null_runs"),
        n(is_empty).alias("empty_rows"),
        F.countDistinct(F.when(is_empty, F.col("run_id"))).alias("empty_runs"),
    )
    return agg.select(
        F.explode(
            F.array(
                F.struct(F.lit("null").alias("key_kind"), F.col("null_rows").alias("rows_before"), F.col("null_runs").alias("runs")),
                F.struct(F.lit("empty").alias("key_kind"), F.col("empty_rows").alias("rows_before"), F.col("empty_runs").alias("runs")),
            )
        ).alias("k")
    ).select("k.*", F.when(F.col("k.rows_before") > 0, 1).otherwise(0).cast("long").alias("rows_after"))


def moved_out_of_scope(coded_rows: DataFrame, parsed_ok: Column) -> DataFrame:
    """Keys whose newest parsed row is out of scope while an older in-scope row is kept.

    One aggregate per key computes both the newest row and the newest in-scope row.
    """
    order = [F.col("ingest_date"), F.col("run_id"), F.col("raw_payload")]
    per_key = (
        coded_rows.where(parsed_ok & F.col("chapter_id").isNotNull())
        .groupBy("chapter_id")
        .agg(
            F.max(F.struct(*order, F.col("state"), F.col("state_code"))).alias("newest"),
            F.max(F.when(F.col("state_code").isNotNull(), F.struct(*order))).alias("kept"),
        )
    )
    return per_key.where(F.col("newest.state_code").isNull() & F.col("kept").isNotNull()).select(
        "chapter_id",
        F.col("newest.state").alias("latest_state"),
        F.col("newest.ingest_date").alias("latest_ingest_date"),
        F.col("kept.ingest_date").alias("kept_ingest_date"),
    )


def hidden_valid_versions(tagged: DataFrame, scoped: DataFrame) -> DataFrame:
    """Keys whose latest version fails although an older in-scope version would pass."""
    passes = ~rule_coordinates().condition()
    valid = _keyed(scoped).where(passes).groupBy("chapter_id").agg(F.max("ingest_date").alias("latest_valid_ingest_date"))
    failed = _keyed(tagged).where(F.col("dq_status") == "QUARANTINED").select(
        "chapter_id", F.col("ingest_date").alias("winner_ingest_date"), F.col("dq_fail").alias("winner_fail")
    )
    return failed.join(valid, "chapter_id")


def stale_gold_rows(gold: DataFrame, tagged: DataFrame) -> DataFrame:
    """Published rows whose current feed version is quarantined, so gold shows an older one."""
    q = tagged.where(F.col("dq_status") == "QUARANTINED").where(F.col("chapter_id").isNotNull()).select("chapter_id", "dq_fail")
    return gold.select("chapter_id", "chapter_name", "lastloaddate").join(q, "chapter_id")


def gold_orphans(gold: DataFrame, flat: DataFrame) -> DataFrame:
    """Published rows whose key no bronze row carries any more."""
    keys = flat.select("chapter_id").where(F.col("chapter_id").isNotNull()).distinct()
    return gold.select("chapter_id", "state_code", "lastloaddate").join(keys, "chapter_id", "left_anti")


def published_counts(gold: DataFrame) -> DataFrame:
    """Published chapters per state and quality status."""
    return gold.groupBy("state_code", "dq_status").agg(
        F.count(F.lit(1)).alias("chapters"),
        F.count("lon_lat_ratio").alias("with_ratio"),
        F.max("lastloaddate").alias("latest_load"),
    )


def approx_distinct_keys(df: DataFrame, group: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL keys per group (about 1% error)."""
    return df.groupBy(group).agg(F.approx_count_distinct("chapter_id", rsd).cast("double").alias("approx_distinct_chapters"))


def payload_length_quantiles(bronze: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact rows and approximate p50 / p90 / p99 payload lengths (code points) per endpoint."""
    q = F.percentile_approx(F.length("raw_payload"), [0.5, 0.9, 0.99], accuracy)
    return bronze.groupBy("source_url").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "source_url",
        "rows",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def volume_by_run(bronze: DataFrame, coded_rows: DataFrame, scope_states: DataFrame) -> DataFrame:
    """In-scope rows per run and state code, before deduplication, zeros included.

    ``missing_after_present`` flags a required state with no rows in a run although a run
    with an earlier ingest date had rows for it.  The fixed list of states reaches every run
    as one array, so the run grid is an explode; without states there are no rows.
    """
    required = F.coalesce("required", F.lit(False)).alias("required")
    states = scope_states.agg(F.collect_list(F.struct("state_code", required))).scalar()
    runs = bronze.groupBy("run_id").agg(F.min("ingest_date").alias("ingest_date"))
    grid = runs.withColumn("_states", states).select("run_id", "ingest_date", F.explode("_states").alias("_s")).select("run_id", "ingest_date", "_s.*")
    counts = (
        coded_rows.where(F.col("state_code").isNotNull())
        .groupBy("run_id", "state_code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    first_present = counts.join(runs, "run_id").groupBy("state_code").agg(F.min("ingest_date").alias("_first"))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    missing = F.col("required") & (rows == 0) & F.coalesce(F.col("_first") < F.col("ingest_date"), F.lit(False))
    return (
        grid.join(counts, ["run_id", "state_code"], "left")
        .join(first_present, "state_code", "left")
        .select("run_id", "ingest_date", "state_code", rows.alias("rows"), missing.alias("missing_after_present"))
    )


def quarantine_age(scoped: DataFrame, key: str = "chapter_id") -> DataFrame:
    """Per chapter quarantined now: since which landing it has been quarantined throughout.

    Replaying refine once per landing date, a key's winner only changes on the key's own
    ingest dates, so the key's status history is the tagged best row of each of its dates.
    The current streak starts at the first of its dates after the last accepted one (or at
    its first date when it was never accepted).  Only aggregates and one keyed join: the
    rows per key are bounded by its number of landing dates.
    """
    from featurelake.operators.dedupe import latest_per_key
    from featurelake.plans.refine import LATEST_COLUMNS, tag

    winners = tag(latest_per_key(_keyed(scoped), [key, "ingest_date"]).select(*LATEST_COLUMNS))
    accepted = F.col("dq_status") != "QUARANTINED"
    per_key = winners.groupBy(key).agg(
        F.max(F.struct("ingest_date", "dq_status", "dq_fail")).alias("_now"),
        F.max(F.when(accepted, F.col("ingest_date"))).alias("last_accepted"),
    )
    now_failing = per_key.where(F.col("_now.dq_status") == "QUARANTINED")
    streak = (
        winners.select(key, "ingest_date")
        .join(now_failing.select(key, "last_accepted"), key)
        .where(F.col("last_accepted").isNull() | (F.col("ingest_date") > F.col("last_accepted")))
        .groupBy(key)
        .agg(F.min("ingest_date").alias("quarantined_since"), F.count(F.lit(1)).alias("versions_quarantined"))
    )
    return now_failing.join(streak, key).select(
        key,
        "quarantined_since",
        "versions_quarantined",
        F.col("last_accepted").alias("last_accepted_ingest_date"),
        F.col("_now.dq_fail").alias("dq_fail"),
    )


def state_drift(scoped: DataFrame) -> DataFrame:
    """Runs in which a chapter's canonical state differs from the run it last appeared in.

    Such a chapter moves between state volumes; per key and run the greatest payload is
    the run's version, as in ``change_log``.
    """
    per_run = Window.partitionBy("chapter_id", "run_id").orderBy(F.col("raw_payload").desc())
    one = (
        _keyed(scoped)
        .withColumn("_rn", F.row_number().over(per_run))
        .where("_rn = 1")
        .select("chapter_id", "run_id", "ingest_date", "state_code")
    )
    runs = Window.partitionBy("chapter_id").orderBy("ingest_date", "run_id")
    prev = one.withColumn("previous_state_code", F.lag("state_code").over(runs)).withColumn("_n", F.row_number().over(runs))
    return prev.where((F.col("_n") > 1) & ~F.col("state_code").eqNullSafe(F.col("previous_state_code"))).select(
        "chapter_id", "run_id", "ingest_date", "previous_state_code", "state_code"
    )
