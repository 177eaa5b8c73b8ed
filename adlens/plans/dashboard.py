"""The whole dashboard for one selection, from one pass over the ad rows.

The refresh reads the exports once into a small *cube* (see
:mod:`adlens.operators.cube`), split by whether a row passes the selection.

The cube is written to the session's checkpoint folder, which cuts the
lineage to the exports: a lost executor re-reads the cube, not the raw scan.
Every view then reads the cube, the small ledger or the day-grain daily
table; only the one-campaign daily series reads the filtered ad rows, where
its campaign predicate reaches the scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ratios import div
from adlens.operators import breakdowns as bd
from adlens.operators import filters as flt
from adlens.operators import reports as rp
from adlens.operators import summary as sm
from adlens.operators import trends as tr
from adlens.operators.aggregates import to_output
from adlens.operators.cube import dashboard_cube, value_bounds
from adlens.operators.model import campaign_sums, daily_channel_sums, daily_model, daily_sums
from adlens.plans.data import MarketingData
from adlens.plans.selections import ALWAYS_ON_CAMPAIGN
from adlens.session import checkpoint_root, new_output_dir, parallelism
from adlens.sources.reports import read_report, write_report

# The views listed by :func:`dashboard_refresh_views` under the names of the queries they equal.
QUERY_VIEWS = (
    "kpi_summary", "filter_summary", "value_bounds", "dimension_values", "revenue_spend_trend", "channel_metrics",
    "channel_spend_share", "channel_totals", "channel_top_campaigns", "campaign_daily", "state_channel_metrics",
    "state_summary", "state_roas_ranking", "state_spend_share", "tactic_channel_metrics", "tactic_roas_ranking",
    "day_of_week_performance", "weekly_performance", "profitability_trend", "customer_mix",
    "unit_economics_summary", "benchmarks", "percentile_alerts", "threshold_alerts", "metric_histogram",
    "channel_attribution", "attribution_share", "attribution_funnel", "business_insights",
)


def _row_mean_roas() -> Column:
    return div(F.sum("roas_sum"), F.sum("roas_count"))


def dashboard_daily(data: MarketingData, cube: DataFrame, filters: flt.Filters) -> DataFrame:
    """The enriched daily table in the selection's date range, from the cube's
    day grain (every ad row of each day, selected or not)."""
    days = cube.where(F.col("grain") == "day")
    analysis = tr.daily_analysis(daily_model(data.business(), daily_sums(daily_channel_sums(days))))
    return flt.filter_dates(analysis, filters.start, filters.end)


def build_dashboard(
    data: MarketingData,
    filters: flt.Filters | None = None,
    channel: str = "Facebook",
    campaign: str = ALWAYS_ON_CAMPAIGN,
    rank_by: str = "roas",
    top_n: int = 10,
    min_campaign_spend: float = 0.0,
    cube: DataFrame | None = None,
    daily: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Every view of the dashboard for one selection, keyed by view name.

    ``channel`` and ``campaign`` are the drill-down picks; ``rank_by``,
    ``top_n`` and ``min_campaign_spend`` set the campaign ranking.  Pass a
    materialised ``cube`` to share one pass over the ad rows, and a cached
    ``daily`` table (see :func:`dashboard_daily`) that a dozen views read.
    """
    resolved = (filters or flt.Filters()).resolved(data.span)
    lo, hi = resolved.start, resolved.end
    if cube is None:
        cube = dashboard_cube(data.marketing(), resolved)
    lines = cube.where(F.col("grain") == "line")
    days = cube.where(F.col("grain") == "day")
    fm = lines.where(F.col("selected"))
    fm_days = days.where(F.col("selected"))
    business = data.business()
    fb = flt.filter_dates(business, lo, hi)
    if daily is None:
        daily = dashboard_daily(data, cube, resolved)
    campaigns = campaign_sums(lines)
    channels = bd.channel_metrics(fm)
    states = bd.state_summary(fm)
    top = bd.top_campaigns(campaigns, by=rank_by, n=top_n, min_spend=min_campaign_spend)
    channel_top = bd.channel_top_campaigns(fm, channel, 10, roas_mean=_row_mean_roas())
    attribution = sm.attribution_sums(days, fb)
    return {
        "filter_summary": flt.filter_summary(lines, fb, resolved, rows_column="rows"),
        "value_bounds": value_bounds(business, cube),
        "dimension_values": flt.dimension_values(lines),
        "kpi_summary": sm.kpi_summary(fm, fb),
        "channel_metrics": channels,
        "channel_spend_share": bd.channel_spend_share(fm),
        "best_channel": bd.best_channel(channels),
        "channel_totals": bd.channel_totals(fm, channel),
        "channel_daily": bd.channel_daily(fm_days, channel),
        "channel_top_campaigns": channel_top,
        "state_channel_metrics": bd.state_channel_metrics(fm),
        "state_summary": states,
        "state_roas_ranking": bd.state_roas_ranking(fm),
        "state_spend_share": bd.state_spend_share(fm),
        "tactic_channel_metrics": bd.tactic_channel_metrics(fm),
        "tactic_roas_ranking": bd.tactic_roas_ranking(fm),
        "top_campaigns": top,
        "campaign_detail": bd.campaign_detail(top, campaign),
        "campaign_daily": bd.campaign_daily(flt.filter_marketing(data.marketing(resolved.window), resolved), campaign),
        "daily_analysis": to_output(daily),
        "revenue_spend_trend": tr.revenue_spend_trend(daily),
        "profitability_trend": tr.profitability_trend(daily),
        "customer_mix": tr.customer_mix(daily),
        "day_of_week_performance": tr.day_of_week_performance(daily),
        "weekly_performance": tr.weekly_performance(daily),
        "unit_economics_summary": tr.unit_economics_summary(daily),
        "benchmarks": tr.benchmarks(daily),
        "percentile_alerts": tr.percentile_alerts(daily),
        "threshold_alerts": tr.threshold_alerts(daily),
        "metric_histogram": tr.metric_histogram(daily),
        "channel_attribution": sm.channel_attribution(attribution),
        "attribution_share": sm.attribution_share(attribution),
        "attribution_funnel": sm.attribution_funnel(attribution, fb),
        "business_insights": sm.business_insights(fm, fb),
        "format_channel_report": rp.format_channel_report(channels),
        "format_state_report": rp.format_state_report(states),
        "format_top_campaigns": rp.format_top_campaigns(top),
        "format_channel_top_campaigns": rp.format_channel_top_campaigns(channel_top),
        "campaign_performance": to_output(campaigns),
    }


def export_dashboard(spark: SparkSession, views: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the daily, campaign and channel reports under ``folder``; return them read back."""
    out = {}
    for name, view, sort, single in (
        ("daily_report", views["daily_analysis"], ["date"], True),
        ("campaign_report", views["campaign_performance"], None, False),
        ("channel_report", views["channel_metrics"], ["channel"], True),
    ):
        path = write_report(view, f"{folder}/{name}", sort_by=sort, single_file=single)
        out[name] = read_report(spark, path, view.schema)
    return out


def view_totals(view: DataFrame) -> tuple[int, float | None, float | None]:
    """Row count and exact sums of ``spend`` and ``attributed_revenue``, None where a view has no such numbers."""
    types = dict(view.dtypes)
    sums = [
        (F.sum(F.col(c).cast("decimal(38,10)")) if types.get(c) == "double" else F.lit(None)).cast("double").alias(c)
        for c in ("spend", "attributed_revenue")
    ]
    return tuple(view.agg(F.count(F.lit(1)), *sums).first())


def materialize_views(
    spark: SparkSession,
    views: dict[str, DataFrame],
    folder: str,
    threads: int = 8,
    stored: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Write every view as a Parquet table under ``folder`` and list them.

    The views are small, independent jobs, so they are submitted from a few
    driver threads at once and Spark runs them side by side.  Returns one row
    per view: its name, row count and money totals, read back from the written
    files, and its location.  ``stored`` views are listed too, not written.
    """

    def write(item: tuple[str, DataFrame]) -> tuple:
        name, view = item
        path = f"{folder}/{name}"
        view.write.mode("errorifexists").parquet(path)
        return name, *view_totals(spark.read.parquet(path)), path

    def measure(item: tuple[str, DataFrame]) -> tuple:
        name, view = item
        return name, *view_totals(view), None

    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        listed = [*pool.map(write, views.items()), *pool.map(measure, (stored or {}).items())]
    return spark.createDataFrame(
        listed, "view string, rows bigint, spend double, attributed_revenue double, path string"
    )


@contextmanager
def stored_cube(data: MarketingData, filters: flt.Filters, folder: str) -> Iterator[tuple[DataFrame, DataFrame]]:
    """The cube, written to ``folder`` in one pass over the exports, and the daily table; cached while in use."""
    dashboard_cube(data.marketing(), filters).write.mode("errorifexists").parquet(f"{folder}/cube")
    cube = data.ledger_raw.sparkSession.read.parquet(f"{folder}/cube").persist()
    daily = dashboard_daily(data, cube, filters).persist()
    try:
        yield cube, daily
    finally:
        daily.unpersist()
        cube.unpersist()


def dashboard_refresh(spark: SparkSession, path: str) -> DataFrame:
    """Refresh the whole dashboard for the default selection.

    Aggregates the exports once into the cube and writes it under the
    checkpoint folder, writes the three CSV reports and every view as a
    Parquet table, and returns one row per view with its row count and
    location.  The cube and daily table are cached only for the refresh.
    """
    checkpoint_root(spark)
    data = MarketingData.from_folder(spark, path)
    resolved = flt.Filters().resolved(data.span)
    folder = new_output_dir(spark, "dashboard")
    with stored_cube(data, resolved, folder) as (cube, daily):
        views = build_dashboard(data, resolved, cube=cube, daily=daily)
        export_dashboard(spark, views, f"{folder}/reports")
        written = materialize_views(spark, views, f"{folder}/views", min(8, parallelism(spark)))
    return written.select("view", "rows", "path")


def dashboard_refresh_views(spark: SparkSession, path: str) -> DataFrame:
    """Refresh the whole dashboard and report each view's size and money totals, to check the run by.

    Each view is named for the registered query whose result it equals.  Equal
    totals across views show that they were built from the same rows:
    ``channel_metrics`` and its report, or ``revenue_spend_trend``,
    ``weekly_performance`` and the daily report.
    """
    checkpoint_root(spark)
    data = MarketingData.from_folder(spark, path)
    resolved = flt.Filters().resolved(data.span)
    folder = new_output_dir(spark, "dashboard")
    with stored_cube(data, resolved, folder) as (cube, daily):
        built = build_dashboard(data, resolved, cube=cube, daily=daily)
        by_spend = build_dashboard(data, resolved, "Google", rank_by="spend", top_n=50, cube=cube, daily=daily)
        views = {name: built[name] for name in QUERY_VIEWS} | {
            "top_campaigns_by_roas": built["top_campaigns"],
            "channel_daily": by_spend["channel_daily"],
            "campaign_detail": by_spend["campaign_detail"],
        }
        reports = export_dashboard(spark, built, f"{folder}/reports")
        stored = {f"export_{name}": report for name, report in reports.items()}
        written = materialize_views(spark, views, f"{folder}/views", min(8, parallelism(spark)), stored)
    return written.drop("path")
