"""Product configuration: which JSON paths, keys, scope, rules and table names a feed uses."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone


@dataclass(frozen=True)
class Product:
    """Everything that ties the generic operators to one data product.

    ``attributes`` maps output columns to names inside the feature's ``attributes`` object,
    ``coordinates`` maps output columns to names inside ``geometry``.  ``states`` maps each
    in-scope code to the upper-case spellings that stand for it.
    """

    name: str = "university_chapters"
    key: str = "chapter_id"
    name_column: str = "chapter_name"
    attributes: tuple[tuple[str, str], ...] = (
        ("chapter_id", "ChapterID"),
        ("chapter_name", "University_Chapter"),
        ("city", "City"),
        ("state", "State"),
        ("source_object_id", "OBJECTID"),
    )
    coordinates: tuple[tuple[str, str], ...] = (("longitude", "x"), ("latitude", "y"))
    # In-scope state codes and the upper-case spellings that map to each of them.
    states: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("CA", ("CA", "CALIFORNIA")),
        ("OR", ("OR", "OREGON")),
        ("WA", ("WA", "WASHINGTON")),
    )
    required_states: tuple[str, ...] = ("CA",)
    # Source-side filter sent with every request of a fetch scan.
    source_filter_field: str = "State"
    bronze_layer: str = "bronze"
    silver_layer: str = "silver"
    gold_layer: str = "gold"
    partition_by: tuple[str, ...] = ("ingest_date",)
    # Hash buckets of the keyed tables: a merge rewrites the buckets that its keys fall into.
    buckets: int = 16
    # Records per request of a fetch scan.
    page_size: int = 1000

    @property
    def scope(self) -> tuple[str, ...]:
        return tuple(code for code, _ in self.states)

    def where_clause(self) -> str:
        """The source-side filter a fetch scan sends: the exact in-scope codes."""
        from featurelake.sources.live import source_filter

        return source_filter(self.source_filter_field, self.scope)

    def aliases(self) -> dict[str, str]:
        return {alias: code for code, names in self.states for alias in names}

    def table(self, layer: str, suffix: str = "") -> str:
        """Conventional ``<layer>.tbl_<object>[suffix]`` name, always lower case."""
        return f"{layer}.tbl_{self.name}{suffix}".lower()

    @property
    def bronze_table(self) -> str:
        return self.table(self.bronze_layer)

    @property
    def silver_table(self) -> str:
        return self.table(self.silver_layer)

    @property
    def quarantine_table(self) -> str:
        return self.table(self.silver_layer, "_quarantine")

    @property
    def gold_table(self) -> str:
        return self.table(self.gold_layer)

    @property
    def view_name(self) -> str:
        return f"{self.gold_layer}.vw_tbl_{self.name}".lower()

    def with_layers(self, suffix: str) -> "Product":
        """Same product with every layer (schema) name suffixed, for isolated workspaces."""
        from dataclasses import replace

        return replace(
            self,
            bronze_layer=f"{self.bronze_layer}{suffix}",
            silver_layer=f"{self.silver_layer}{suffix}",
            gold_layer=f"{self.gold_layer}{suffix}",
        )


@dataclass(frozen=True)
class Run:
    """One run's identity: a run ID and a single clock reading shared by all its outputs."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))


CHAPTERS = Product()
