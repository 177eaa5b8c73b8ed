"""Raw sources and sinks: ad exports, the business ledger and CSV reports."""

from adlens.sources.exports import (
    DEFAULT_EXPORTS,
    MARKETING_COLUMNS,
    AdExport,
    conform_export,
    marketing_rows,
    read_exports,
    read_table,
    with_row_metrics,
)
from adlens.sources.layout import normalize_columns, normalize_name
from adlens.sources.ledger import BUSINESS_COLUMNS, business_rows
from adlens.sources.reports import read_report, write_report

__all__ = [
    "BUSINESS_COLUMNS",
    "DEFAULT_EXPORTS",
    "MARKETING_COLUMNS",
    "AdExport",
    "business_rows",
    "conform_export",
    "marketing_rows",
    "normalize_columns",
    "normalize_name",
    "read_exports",
    "read_report",
    "read_table",
    "with_row_metrics",
    "write_report",
]
