"""Ad-platform exports: read each layout on its own, conform, tag, union.

Each channel exports its own header layout, so every export is read and
conformed separately and the branches are then unioned *by name*; a single read
over several layouts would bind columns by position.  The channel is a literal
per branch, so a channel predicate prunes whole branches of the union.

The conformed marketing table is::

    date date, tactic, state, campaign string,
    impressions, clicks bigint, spend, attributed_revenue decimal(18,4),
    channel string, ctr, cpc, cpm, roas double
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.numeric import MONEY, parse_count, parse_money
from adlens.functions.ratios import per_mille, ratio, ratio0
from adlens.sources.layout import MARKETING_ALIASES, normalize_columns

DATE_FORMAT = "yyyy-MM-dd"

DIMENSIONS = ("tactic", "state", "campaign")
COUNT_MEASURES = ("impressions", "clicks")
MONEY_MEASURES = ("spend", "attributed_revenue")
MEASURES = COUNT_MEASURES + MONEY_MEASURES

# Columns the model needs; each must come from at least one export.
REQUIRED_MARKETING = ("date",) + DIMENSIONS + MEASURES

MARKETING_COLUMNS = (
    "date", "tactic", "state", "campaign", "impressions", "clicks", "spend",
    "attributed_revenue", "channel", "ctr", "cpc", "cpm", "roas",
)

# The three exports of this data set: (table name, channel label).
DEFAULT_EXPORTS = (("fb_ads", "Facebook"), ("google_ads", "Google"), ("tiktok_ads", "TikTok"))


@dataclass(frozen=True)
class AdExport:
    """One raw export and the channel it reports on."""

    channel: str
    raw: DataFrame

    @property
    def columns(self) -> list[str]:
        return normalize_columns(self.raw, MARKETING_ALIASES).columns


DateLike = _dt.date | str


def date_text(d: DateLike) -> str:
    """ISO text of a date bound, for comparison with the raw ``date`` text."""
    return d.isoformat() if isinstance(d, _dt.date) else str(d)


def in_window(lo: DateLike, hi: DateLike) -> Column:
    """Whether the raw ``date`` text lies in an inclusive range.

    Text in another form, like ``12/30/2024``, passes too, so that parsing
    fails on it instead of the row being lost.  Scans skip rows by the order of
    the text, so it must sort before or after all dates of this century, or, like
    ``20240102``, among those of the window's years.
    """
    date, year = F.col("date"), date_text(hi)[:4]
    inside = date.between(date_text(lo), date_text(hi))
    exactly = date.try_cast("date").between(*[F.lit(date_text(bound)).cast("date") for bound in (lo, hi)])
    of_last_year = (date >= f"{year}.") & (date < f"{year}:")
    return (inside | (date < "2000") | (date >= "21") | of_last_year) & F.coalesce(exactly, F.lit(True))


def parse_date(c: str = "date") -> Column:
    """``yyyy-MM-dd`` text to a date; a malformed value fails the job, whatever
    the session's ANSI setting.

    The plain date cast parses ISO text without a formatter; the length and
    dash positions pin the text to exactly ``yyyy-MM-dd``.
    """
    q = "`" + c.replace("`", "``") + "`"
    return F.expr(
        f"CASE WHEN {q} IS NOT NULL AND (try_cast({q} AS DATE) IS NULL OR NOT (length({q}) = 10 "
        f"AND substring({q}, 5, 1) = '-' AND substring({q}, 8, 1) = '-')) "
        f"THEN raise_error(concat('malformed date: ', {q})) ELSE try_cast({q} AS DATE) END"
    )


# Cells that spreadsheets and data tools write for a missing value.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "#NA", "#N/A", "#N/A N/A", "<NA>", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def read_table(
    spark: SparkSession, path: str, fmt: str = "parquet", date_format: str = DATE_FORMAT, **options
) -> DataFrame:
    """Read one raw table; ``options`` go to Spark's reader.

    CSV is read with a header and every cell as text.  Quoted cells may hold
    commas and doubled quotes, and a missing-value token is NULL.  If cells hold
    line breaks, pass ``multiLine=True``; each file is then read by one task.
    Dates in ``date_format`` become ISO text; one in another form stays as it
    is, so that parsing reports it.
    """
    if fmt == "csv":
        plain = {"header": True, "inferSchema": False, "quote": '"', "escape": '"'}
        df = spark.read.options(**{**plain, **options}).csv(path)
        cells = {c: F.col("`" + c.replace("`", "``") + "`") for c in df.columns}
        known = {c: F.when(~cell.isin(*MISSING_TOKENS), cell) for c, cell in cells.items()}
        if date_format != DATE_FORMAT:
            for c in (c for c in known if c.strip().lower() == "date"):
                iso = F.date_format(F.try_to_timestamp(known[c], F.lit(date_format)), DATE_FORMAT)
                known[c] = F.coalesce(iso, F.concat(F.lit("not in the given form: "), known[c]))
        return df.select(*[value.alias(c) for c, value in known.items()])
    reader = spark.read
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.format(fmt).load(path)


def conform_export(
    raw: DataFrame,
    channel: str,
    window: tuple[DateLike, DateLike] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Normalise headers, coerce measures and stamp ``channel`` on one export.

    ``window`` keeps only report days in an inclusive range.  It is applied to
    the raw ``yyyy-MM-dd`` text before parsing, so Parquet row groups outside
    the range are skipped by the scan.  Columns other than the model's
    (``notes``, ``pulled_at``) are dropped unless named in ``keep``; a missing dimension is NULL and a
    missing measure is 0.
    """
    df = normalize_columns(raw, MARKETING_ALIASES)
    present = set(df.columns)
    if "date" not in present:
        raise ValueError(f"the {channel} export has no date column")
    if window is not None:
        df = df.where(in_window(*window))
    cols = [parse_date("date").alias("date")]
    for d in DIMENSIONS:
        cols.append((F.col(d) if d in present else F.lit(None)).cast("string").alias(d))
    for m in COUNT_MEASURES:
        cols.append((parse_count(m) if m in present else F.lit(0).cast("bigint")).alias(m))
    for m in MONEY_MEASURES:
        cols.append((parse_money(m) if m in present else F.lit(0).cast(MONEY)).alias(m))
    cols.append(F.lit(channel).alias("channel"))
    cols.extend(F.col(c) for c in keep)
    return df.select(*cols)


def with_row_metrics(df: DataFrame) -> DataFrame:
    """Per-row ctr, cpc, cpm and roas, each with its own zero-divisor policy."""
    return df.withColumns(
        {
            "ctr": ratio0("clicks", "impressions"),
            "cpc": ratio("spend", "clicks"),
            "cpm": per_mille("spend", "impressions", guard=ratio),
            "roas": ratio("attributed_revenue", "spend"),
        }
    )


def check_required(exports: list[AdExport]) -> None:
    """Fail naming every model column that no export supplies."""
    supplied: set[str] = set()
    for e in exports:
        supplied.update(e.columns)
    missing = [c for c in REQUIRED_MARKETING if c not in supplied]
    if missing:
        raise ValueError("no ad export supplies the required column(s): " + ", ".join(missing))


def marketing_rows(
    exports: list[AdExport],
    window: tuple[DateLike, DateLike] | None = None,
) -> DataFrame:
    """Union the conformed exports into the typed marketing table.

    Every input row gives one output row; repeated rows stay.
    """
    if not exports:
        raise ValueError("at least one ad export is needed")
    check_required(exports)
    branches = [conform_export(e.raw, e.channel, window) for e in exports]
    union = reduce(lambda a, b: a.unionByName(b), branches)
    return with_row_metrics(union).select(*MARKETING_COLUMNS)


def read_exports(
    spark: SparkSession,
    folder: str,
    tables: tuple[tuple[str, str], ...] = DEFAULT_EXPORTS,
    fmt: str = "parquet",
    **options,
) -> list[AdExport]:
    """Read the named export tables (``<folder>/<name>.<fmt>``) of a data set."""
    return [AdExport(channel, read_table(spark, f"{folder}/{name}.{fmt}", fmt, **options)) for name, channel in tables]
