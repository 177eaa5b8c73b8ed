"""Validation reports over the raw inputs, counted before any coercion.

The ingest maps unparseable measure cells to 0 and keeps repeated rows; these
reports say how much of that happened, per channel and per measure, so a data
team can see dirt before it reaches a KPI.

Repeated rows are found by a fingerprint of the whole stored row (SHA-256 over
an unambiguous JSON encoding in which NULL and empty text differ), so the
shuffle that counts distinct rows moves 32-byte keys rather than whole rows
with their free-text columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from adlens.functions.numeric import is_decimal_text
from adlens.operators.aggregates import to_output
from adlens.sources.exports import COUNT_MEASURES, DATE_FORMAT, MEASURES, AdExport, conform_export, with_row_metrics
from adlens.sources.layout import BUSINESS_ALIASES, MARKETING_ALIASES, normalize_columns, normalize_name
from adlens.sources.ledger import LEDGER_COUNTS, LEDGER_MEASURES


def row_fingerprint(df: DataFrame) -> Column:
    """SHA-256 of every column of a row as stored; timestamps keep microseconds."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        parts.append(c.cast("string").alias(f.name))
    return F.sha2(F.to_json(F.struct(*parts)), 256)


def _cell_counts(c: str) -> list[Column]:
    col = F.col(c)
    return [
        F.count_if(col.isNull()).alias(f"{c}__null"),
        F.count_if(col.isNotNull() & ~is_decimal_text(col)).alias(f"{c}__bad"),
        F.count_if(is_decimal_text(col) & (col.try_cast("double") < 0)).alias(f"{c}__neg"),
    ]


def ad_export_measure_checks(exports: list[AdExport]) -> DataFrame:
    """Per (channel, measure): presence, rows, NULL, unparseable and negative cells.

    A measure the export lacks reports ``column_present = false`` and zeros.
    Each export is scanned once; its one-row aggregate is then unpivoted.
    """
    parts = []
    for e in exports:
        df = normalize_columns(e.raw, MARKETING_ALIASES)
        present = [m for m in MEASURES if m in df.columns]
        agg = df.agg(F.count(F.lit(1)).alias("rows"), *[x for m in present for x in _cell_counts(m)])
        entries = []
        for m in MEASURES:
            if m in present:
                entries.append(f"'{m}', true, `{m}__null`, `{m}__bad`, `{m}__neg`")
            else:
                entries.append(f"'{m}', false, 0L, 0L, 0L")
        stacked = agg.select(
            F.lit(e.channel).alias("channel"),
            F.col("rows"),
            F.expr(
                f"stack({len(entries)}, {', '.join(entries)}) "
                "AS (measure, column_present, null_cells, unparseable_cells, negative_values)"
            ),
        )
        parts.append(
            stacked.select(
                "channel",
                "measure",
                "column_present",
                "rows",
                F.col("null_cells").cast("bigint").alias("null_cells"),
                F.col("unparseable_cells").cast("bigint").alias("unparseable_cells"),
                F.col("negative_values").cast("bigint").alias("negative_values"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def _ledger_bounds(ledger_raw: DataFrame) -> DataFrame:
    led = normalize_columns(ledger_raw, BUSINESS_ALIASES)
    d = F.to_date(F.col("date"), DATE_FORMAT)
    return led.agg(F.min(d).alias("ledger_lo"), F.max(d).alias("ledger_hi"))


def ad_export_row_checks(exports: list[AdExport], ledger_raw: DataFrame) -> DataFrame:
    """Per channel: rows, repeated rows, NULL state and tactic, days outside the ledger.

    ``repeated_rows`` is rows minus distinct stored rows.  The ledger span is a
    one-row aggregate paired with each export by a single-row cross join.
    """
    bounds = _ledger_bounds(ledger_raw)
    parts = []
    for e in exports:
        df = normalize_columns(e.raw, MARKETING_ALIASES)
        fp = row_fingerprint(df)
        d = F.to_date(F.col("date"), DATE_FORMAT)
        state = F.col("state") if "state" in df.columns else F.lit(None)
        tactic = F.col("tactic") if "tactic" in df.columns else F.lit(None)
        keyed = df.select(
            fp.alias("fp"), d.alias("d"), state.alias("state"), tactic.alias("tactic")
        ).crossJoin(bounds)
        outside = (F.col("d") < F.col("ledger_lo")) | (F.col("d") > F.col("ledger_hi"))
        agg = keyed.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("fp").alias("distinct_rows"),
            F.count_if(F.col("state").isNull()).alias("null_state_rows"),
            F.count_if(F.col("tactic").isNull()).alias("null_tactic_rows"),
            F.count_if(outside).alias("outside_ledger_rows"),
        )
        parts.append(
            agg.select(
                F.lit(e.channel).alias("channel"),
                "rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                "null_state_rows",
                "null_tactic_rows",
                "outside_ledger_rows",
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def business_ledger_checks(ledger_raw: DataFrame) -> DataFrame:
    """One row: rows, distinct and repeated dates, conflicting dates, missing days,
    NULL and unparseable measure cells.

    A date conflicts when its rows differ in at least one stored column.
    Missing days are calendar days between the first and last date with no row.
    """
    led = normalize_columns(ledger_raw, BUSINESS_ALIASES)
    measures = [m for m in LEDGER_MEASURES if m in led.columns]
    per_row = led.select(
        F.col("date"),
        F.to_date(F.col("date"), DATE_FORMAT).alias("d"),
        row_fingerprint(led).alias("fp"),
        sum((F.col(m).isNull().cast("bigint") for m in measures), F.lit(0).cast("bigint")).alias("nulls"),
        sum(
            ((F.col(m).isNotNull() & ~is_decimal_text(F.col(m))).cast("bigint") for m in measures),
            F.lit(0).cast("bigint"),
        ).alias("bad"),
    )
    per_date = per_row.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("fp").alias("versions"),
        F.min("d").alias("d"),
        F.sum("nulls").alias("nulls"),
        F.sum("bad").alias("bad"),
    )
    totals = per_date.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_dates"),
        F.count_if(F.col("versions") > 1).alias("conflicting_dates"),
        F.min("d").alias("lo"),
        F.max("d").alias("hi"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("null_cells"),
        F.coalesce(F.sum("bad"), F.lit(0)).cast("bigint").alias("unparseable_cells"),
    )
    span = F.coalesce(F.datediff("hi", "lo") + 1, F.lit(0)).cast("bigint")
    return totals.select(
        "rows",
        "distinct_dates",
        (F.col("rows") - F.col("distinct_dates")).alias("repeated_date_rows"),
        "conflicting_dates",
        (span - F.col("distinct_dates")).alias("missing_days"),
        "null_cells",
        "unparseable_cells",
    )


# Export delay buckets, in days from the report date to the export run (UTC).
LAG_BUCKETS = (("lag_0_days", 0, 0), ("lag_1_day", 1, 1), ("lag_2_to_7_days", 2, 7), ("lag_8_to_30_days", 8, 30))


def export_lag_checks(exports: list[AdExport]) -> DataFrame:
    """Per channel: how many rows were exported 0, 1, 2-7, 8-30 and over 30 days
    after their report date, how many before it, and the longest delay.

    The export day is the UTC calendar day of ``pulled_at``, taken from epoch
    seconds so the session time zone does not move it.  This sizes how far
    back a refresh must reach to catch late rows.
    """
    parts = []
    for e in exports:
        df = normalize_columns(e.raw, MARKETING_ALIASES)
        if "pulled_at" not in df.columns:
            raise ValueError(f"the {e.channel} export has no pulled_at column")
        export_day = F.floor(F.unix_seconds(F.col("pulled_at").cast("timestamp")) / F.lit(86400))
        lag = (export_day - F.unix_date(F.to_date(F.col("date"), DATE_FORMAT))).cast("bigint")
        lags = df.select(lag.alias("lag"))
        parts.append(
            lags.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("lag") < 0).alias("early_rows"),
                *[F.count_if(F.col("lag").between(lo, hi)).alias(name) for name, lo, hi in LAG_BUCKETS],
                F.count_if(F.col("lag") > 30).alias("lag_over_30_days"),
                F.max("lag").alias("max_lag_days"),
            ).select(F.lit(e.channel).alias("channel"), "*")
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def rows_with_export_day(exports: list[AdExport], window=None) -> DataFrame:
    """Typed rows of all exports with ``export_day``, the UTC day they were exported on."""
    rows = reduce(
        lambda a, b: a.unionByName(b),
        (conform_export(e.raw, e.channel, window, keep=("pulled_at",)) for e in exports),
    )
    day = F.floor(F.unix_seconds(F.col("pulled_at").cast("timestamp")) / F.lit(86400)).cast("int")
    return rows.withColumn("export_day", F.date_from_unix_date(day))


def late_row_restatement(exports: list[AdExport]) -> DataFrame:
    """How far late export rows restate past days, per report date and channel.

    An export run is all rows of a channel pulled on one UTC day.  The
    ``first_`` measures are the date's totals in the first run that covered it,
    the ``final_`` ones its totals over all runs.  Rows are summed by run before
    anything else, so no date is ever gathered row by row.
    """
    measures = ("impressions", "clicks", "spend", "attributed_revenue")
    runs = rows_with_export_day(exports).groupBy("date", "channel", F.col("export_day").alias("run")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(m).alias(m) for m in measures]
    )
    days = runs.groupBy("date", "channel").agg(
        F.min("run").alias("first_run"),
        F.max("run").alias("last_run"),
        F.sum("rows").alias("rows"),
        F.min_by(F.struct("rows", *measures), "run").alias("first"),
        *[F.sum(m).alias(m) for m in measures],
    )
    pairs = [(F.col(f"first.{m}").alias(f"first_{m}"), F.col(m).alias(f"final_{m}")) for m in measures]
    late = (F.col("rows") - F.col("first.rows")).alias("late_rows")
    return to_output(days.select("date", "channel", "first_run", "last_run", late, *[c for pair in pairs for c in pair]))


def _loaded_columns(raw: DataFrame) -> dict[str, str]:
    """Headers, as stored, of the date and the measures that a load reads, with the model's name of each."""
    aliases = MARKETING_ALIASES | BUSINESS_ALIASES
    names = {c: aliases.get(normalize_name(c), normalize_name(c)) for c in raw.columns}
    return {c: name for c, name in names.items() if name in ("date", *MEASURES, *LEDGER_MEASURES)}


def _malformed_date(cell: Column) -> Column:
    """Whether a cell is text other than a calendar day written yyyy-MM-dd."""
    written = cell.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return cell.isNotNull() & ~(written & cell.try_cast("date").isNotNull())


def _out_of_range(cell: Column, name: str) -> Column:
    """Whether a cell is a number that the model's column of this name cannot hold."""
    value = cell.try_cast("decimal(38,4)")
    if name in COUNT_MEASURES + LEDGER_COUNTS:
        beyond = (value > F.lit(2**63 - 1)) | (value < F.lit(-(2**63)))
    else:
        beyond = F.abs(value) >= F.lit(10**14)
    return is_decimal_text(cell) & F.coalesce(beyond, F.abs(cell.try_cast("double")) > 1)


def load_loss_checks(sources: dict[str, DataFrame]) -> DataFrame:
    """What a load would lose, per source and column.

    Counts dates that are no calendar day written yyyy-MM-dd, numbers too large
    for their column, and formatted amounts (``$1,234.50``, ``12.00 USD``),
    which a load reads as 0, with their sum.  Nothing fails on a fault, and
    each source is read once.
    """
    none = F.lit(0).cast("bigint")
    parts = []
    for source, raw in sources.items():
        checks = []
        for header, name in _loaded_columns(raw).items():
            cell = F.col(f"`{header}`")
            if name == "date":
                counts = (F.count_if(_malformed_date(cell)), none, none, F.lit(0.0))
            else:
                bare = F.regexp_replace(cell, "[$,]|USD", "")
                formatted = ~is_decimal_text(cell) & is_decimal_text(bare)
                amount = F.sum(F.when(formatted, bare.try_cast("decimal(28,6)"))).cast("double")
                out_of_range = F.count_if(_out_of_range(cell, name))
                counts = (none, out_of_range, F.count_if(formatted), F.coalesce(amount, F.lit(0.0)))
            labels = ("malformed_dates", "out_of_range", "formatted_cells", "formatted_amount")
            named = [c.alias(label) for c, label in zip(counts, labels)]
            checks.append(F.struct(F.lit(header).alias("column_name"), F.count(F.lit(1)).alias("rows"), *named))
        found = raw.agg(F.array(*checks).alias("checks"))
        parts.append(found.select(F.lit(source).alias("source"), F.inline("checks")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def rows_to_quarantine(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows with a malformed date or a number too large for its column, as (source, row in JSON)."""
    parts = []
    for source, raw in sources.items():
        faults = [
            _malformed_date(F.col(f"`{c}`")) if name == "date" else _out_of_range(F.col(f"`{c}`"), name)
            for c, name in _loaded_columns(raw).items()
        ]
        faulty = raw.where(reduce(lambda a, b: a | b, (F.coalesce(f, F.lit(False)) for f in faults)))
        row = F.to_json(F.struct(*[f"`{c}`" for c in raw.columns]), {"ignoreNullFields": "false"})
        parts.append(faulty.select(F.lit(source).alias("source"), row.alias("row")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def distinct_export_rows(exports: list[AdExport]) -> DataFrame:
    """The marketing table with each stored export row once, and ``copies``, how often it was loaded.

    Rows are the same when all their stored columns are, also those that the
    model leaves out.  Copies are counted map-side, before the shuffle.
    """
    marked = [
        conform_export(e.raw.withColumn("fingerprint", F.unhex(row_fingerprint(e.raw))), e.channel, keep=("fingerprint",))
        for e in exports
    ]
    rows = reduce(lambda a, b: a.unionByName(b), marked)
    once = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    return with_row_metrics(once.drop("fingerprint"))


def double_load_correction(distinct_rows: DataFrame) -> DataFrame:
    """Per date and channel with repeated rows: totals as loaded and with each row once.

    Takes the result of :func:`distinct_export_rows`.
    """
    sums = []
    for m in MEASURES:
        kind = "bigint" if m in COUNT_MEASURES else "decimal(38,4)"
        sums.append(F.sum(F.col(m) * F.col("copies")).cast(kind).alias(f"loaded_{m}"))
        sums.append(F.sum(m).alias(f"corrected_{m}"))
    repeated = F.sum(F.col("copies") - 1).alias("repeated_rows")
    return to_output(distinct_rows.groupBy("date", "channel").agg(repeated, *sums).where("repeated_rows > 0"))
