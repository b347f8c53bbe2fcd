"""Snapshot tables: complete, immutable versions of the rows behind one catalog name.

The name is a view, and each version is a table of its own underneath.  New rows, new columns or
both appear with a single catalog change that points the view at the next version, so readers
see one version or the other, and a job stopped before that leaves everything as it was.

A table with a key is divided into hash buckets, one partition each.  ``merge`` writes only the
buckets that its changes fall into; the next version takes the folders of all other buckets
over as they are.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Partition column of a table divided into this many buckets.
BUCKET = "_bucket_of_{}"
#: Partitions added to a version in one statement.
PARTITIONS_AT_ONCE = 500

Combine = Callable[[DataFrame, DataFrame], DataFrame]


def quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


@dataclass
class _Version:
    """A version that this process wrote, with the folders it shows (below the snapshot's own folder)."""

    table: str
    parts: set[str]
    replaced_at: datetime | None = None


class Snapshots:
    """The snapshot tables under one storage root.

    ``retention`` is how long the files of a replaced version stay for readers that began before
    the switch.  Only folders that this object wrote itself are ever deleted; ``superseded``
    names older versions for the storage's own clean-up.
    """

    def __init__(self, spark: SparkSession, root: str, retention: timedelta = timedelta(hours=6)):
        self.spark = spark
        self.root = root
        self.retention = retention
        self._written: dict[str, list[_Version]] = {}
        self._own: set[str] = set()

    # ---- what a name shows ----------------------------------------------------------------
    def version(self, table: str) -> str | None:
        """The version table that a snapshot's name shows now; None if the name is no snapshot."""
        if not self.spark.catalog.tableExists(table):
            return None
        text = self.spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(table)}").where("col_name = 'View Text'").first()
        found = re.search(r" FROM `([^`]+)`\.`([^`]+)`$", text.data_type) if text else None
        return f"{found[1]}.{found[2]}" if found else None

    def buckets(self, table: str) -> int | None:
        """Into how many buckets the current version is divided; None for an undivided one."""
        version = self.version(table)
        last = self.spark.table(version).columns[-1] if version else ""
        found = re.fullmatch(BUCKET.format(r"(\d+)"), last)
        return int(found[1]) if found else None

    def superseded(self, table: str) -> list[str]:
        """Version tables that a snapshot no longer shows, whoever wrote them."""
        layer, name = table.split(".")
        current = self.version(table)
        names = [f"{layer}.{r.tableName}" for r in self.spark.sql(f"SHOW TABLES IN `{layer}` LIKE '{name}__v*'").collect()]
        return sorted(n for n in names if n != current and re.fullmatch(re.escape(table) + "__v[0-9a-f]{32}", n))

    # ---- writing --------------------------------------------------------------------------------
    def declare(self, table: str, schema: StructType, buckets: int | None = None) -> None:
        """Show a typed version without rows."""
        self._show(table, schema, buckets, {}, self._folder(table))

    def replace(self, table: str, rows: DataFrame, key: str | None = None, buckets: int | None = None) -> None:
        """Show these rows and columns, once they are completely written."""
        folder = self._folder(table)
        if not key:
            rows.write.parquet(folder)
            self._show(table, rows.schema, None, {}, folder)
            return
        self._show(table, rows.schema, buckets, self._write_buckets(rows, key, buckets, folder), folder)

    def merge(self, table: str, changes: DataFrame, key: str, combine: Combine) -> list[int]:
        """Replace the buckets that hold keys of ``changes`` with ``combine(their rows, changes)``.

        Returns the numbers of the buckets written.  ``changes`` is read several times, so pass
        stored rows.  A table that is not divided into buckets is written whole.
        """
        version, buckets = self.version(table), self.buckets(table)
        if not buckets:
            self.replace(table, combine(self.spark.table(table), changes))
            return []
        column = BUCKET.format(buckets)
        touched = sorted(r[0] for r in changes.select(_bucket(key, buckets)).distinct().collect())
        if touched:
            stored = self.spark.table(version)
            current = stored.where(F.col(column).isin(touched)).drop(column)
            folder = self._folder(table)
            written = self._write_buckets(combine(current, changes).select(*current.columns), key, buckets, folder)
            kept = {b: place for b, place in self._places(stored, column).items() if b not in touched}
            self._show(table, current.schema, buckets, kept | written, folder)
        return touched

    def _folder(self, table: str) -> str:
        name = f"v-{uuid.uuid4().hex}"
        self._own.add(name)
        return f"{self.root}/{table.replace('.', '/')}/{name}"

    def _write_buckets(self, rows: DataFrame, key: str, buckets: int, folder: str) -> dict[int, str]:
        column = BUCKET.format(buckets)
        rows.withColumn(column, _bucket(key, buckets)).hint("rebalance", column).write.partitionBy(column).parquet(folder)
        path, files = self._files(folder)
        names = [status.getPath().getName() for status in files.listStatus(path)]
        return {int(name.partition("=")[2]): f"{folder}/{name}" for name in names if name.startswith(f"{column}=")}

    @staticmethod
    def _places(stored: DataFrame, column: str) -> dict[int, str]:
        """Folder of each bucket of a version."""
        folders = {file.rpartition("/")[0] for file in stored.inputFiles()}
        return {int(folder.rpartition(f"/{column}=")[2]): folder for folder in folders}

    # ---- switching and clean-up ---------------------------------------------------------------
    def _show(self, table: str, schema: StructType, buckets: int | None, places: dict[int, str], folder: str) -> None:
        layer, name = table.split(".")
        version = f"{layer}.{name}__v{uuid.uuid4().hex}"
        exists = self.spark.catalog.tableExists(table)
        comments = {f.name: f.metadata["comment"] for f in self.spark.table(table).schema.fields if "comment" in f.metadata} if exists else {}
        comments |= {f.name: f.metadata["comment"] for f in schema.fields if "comment" in f.metadata}
        columns = [f"`{f.name}` {f.dataType.simpleString()}" + (f" COMMENT {_text(comments[f.name])}" if f.name in comments else "") for f in schema.fields]
        divided = ""
        if buckets:
            columns.append(f"`{BUCKET.format(buckets)}` int")
            divided = f" PARTITIONED BY (`{BUCKET.format(buckets)}`)"
        self.spark.sql(f"CREATE TABLE {quoted(version)} ({', '.join(columns)}) USING parquet{divided} LOCATION {_text(folder)}")
        parts = [f"PARTITION (`{BUCKET.format(buckets or 0)}`={b}) LOCATION {_text(place)}" for b, place in sorted(places.items())]
        for at in range(0, len(parts), PARTITIONS_AT_ONCE):
            self.spark.sql(f"ALTER TABLE {quoted(version)} ADD {' '.join(parts[at:at + PARTITIONS_AT_ONCE])}")
        show_view(self.spark, table, version, schema.names)
        self._retire(table, _Version(version, {re.search("v-[0-9a-f]{32}.*", place)[0] for place in [*places.values(), folder]}))

    def _retire(self, table: str, version: _Version) -> None:
        """Note the new version and delete what no version within the retention needs."""
        now = datetime.now(timezone.utc)
        known = self._written.setdefault(table, [])
        for old in known:
            old.replaced_at = old.replaced_at or now
        expired = [old for old in known if now - old.replaced_at >= self.retention]
        known[:] = [old for old in known if old not in expired] + [version]
        for old in expired:
            self.spark.sql(f"DROP TABLE IF EXISTS {quoted(old.table)}")
        needed = set().union(*(v.parts for v in known))
        for part in sorted(set().union(*(old.parts for old in expired)) - needed):
            folder = part.split("/")[0]
            inside = any(other.startswith(f"{folder}/") for other in needed)
            if folder in self._own and not (part == folder and inside):
                path, files = self._files(f"{self.root}/{table.replace('.', '/')}/{part if inside else folder}")
                files.delete(path, True)

    def _files(self, folder: str) -> tuple:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def show_view(spark: SparkSession, view: str, table: str, columns: list[str]) -> None:
    """Point a view at these columns of a table, in one catalog change where it exists."""
    query = f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM {quoted(table)}"
    verb = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
    spark.sql(f"{verb} VIEW {quoted(view)} AS {query}")
