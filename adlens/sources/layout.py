"""Header normalisation shared by every raw source.

Exports spell their headers differently ("Attributed-Revenue", " Spend ",
"# of orders", "impression").  Each header is trimmed, lower-cased, spaces
become ``_``, ``#`` is dropped and ``-`` becomes ``_``; then a small alias table
maps the remaining spellings onto the model's names.  Renaming is a projection,
so predicates on renamed columns still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Header spellings of the ad exports that name a model column differently.
MARKETING_ALIASES = {"impression": "impressions"}

# Header spellings of the business ledger that name a model column differently.
BUSINESS_ALIASES = {
    "_of_orders": "orders",
    "_of_new_orders": "new_orders",
    "num_orders": "orders",
    "num_new_orders": "new_orders",
}


def normalize_name(name: str) -> str:
    """Trim, lower-case, ``' '`` to ``_``, drop ``#``, ``-`` to ``_``."""
    return name.strip().lower().replace(" ", "_").replace("#", "").replace("-", "_")


def normalize_columns(df: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Rename every column to its normalised name, then apply ``aliases``.

    Raises ``ValueError`` when two headers collapse onto the same name, since
    keeping either one silently would pick a column at random.
    """
    aliases = aliases or {}
    names = [aliases.get(normalize_name(c), normalize_name(c)) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"headers {seen[name]!r} and {raw!r} both normalise to {name!r}")
        seen[name] = raw
    return df.toDF(*names)
