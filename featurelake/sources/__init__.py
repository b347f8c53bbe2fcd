"""Sources: the bronze history, recorded fetch-scan pages and the live paged feature service."""

from featurelake.sources.bronze import BRONZE_COLUMNS, BRONZE_SCHEMA, LANDED_SCHEMA, read_bronze
from featurelake.sources.pages import (
    PAGES_SCHEMA,
    counted_pages,
    failed_scans,
    landing_rows,
    landing_runs,
    page_features,
    paged_scan,
    read_pages,
    scan_reads,
    scan_request_params,
    scan_summary,
)

__all__ = [
    "BRONZE_COLUMNS",
    "BRONZE_SCHEMA",
    "LANDED_SCHEMA",
    "PAGES_SCHEMA",
    "failed_scans",
    "landing_rows",
    "page_features",
    "paged_scan",
    "read_bronze",
    "read_pages",
    "scan_reads",
    "scan_request_params",
    "scan_summary",
    "counted_pages",
    "landing_runs",
]
