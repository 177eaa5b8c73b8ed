"""Laws the model must keep on the real tables, and the shape of its plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adlens import MarketingData
from adlens.operators import breakdowns as bd
from adlens.operators import model as mdl
from adlens.operators import summary as sm
from adlens.operators import trends as tr
from adlens.plans import breakdown_queries, model_queries


@pytest.fixture(scope="module")
def data(spark, sf_small):
    return MarketingData.from_folder(spark, sf_small)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_channel_spend_sums_to_kpi_total(data):
    sel = data.select()
    channels = bd.channel_metrics(sel.fm).agg(F.sum("spend")).first()[0]
    assert channels == pytest.approx(sm.kpi_summary(sel.fm, sel.fb).first()["total_spend"], rel=1e-12)


def test_daily_totals_equal_sum_of_channels(data):
    per_channel = mdl.daily_by_channel(data.marketing()).groupBy("date").agg(
        F.sum("spend").alias("s"), F.sum("impressions").alias("i")
    )
    totals = mdl.daily_totals(data.marketing())
    joined = totals.join(per_channel, "date")
    assert joined.count() == totals.count()
    assert joined.where((F.abs(F.col("spend") - F.col("s")) > 1e-6) | (F.col("impressions") != F.col("i"))).count() == 0


def test_shares_sum_to_one(data):
    sel = data.select()
    assert bd.channel_spend_share(sel.fm).agg(F.sum("spend_share")).first()[0] == pytest.approx(1.0)
    assert bd.state_spend_share(sel.fm).agg(F.sum("spend_share")).first()[0] == pytest.approx(1.0)
    assert sm.attribution_share(sel.attribution).agg(F.sum("share")).first()[0] == pytest.approx(1.0)


def test_histogram_counts_every_non_null_day(data):
    daily = data.analysis()
    hist = tr.metric_histogram(daily).groupBy("metric").agg(F.sum("days").alias("days"))
    counts = {r["metric"]: r["days"] for r in hist.collect()}
    for metric in ("spend", "roas", "conversion_rate"):
        assert counts[metric] == daily.where(F.col(metric).isNotNull()).count()


def test_join_keeps_business_row_count(data):
    assert mdl.daily_combined(data.business(), data.marketing()).count() == data.business().count()


def test_results_do_not_depend_on_partitioning(spark, data):
    fm = data.select().fm
    a = sorted(tuple(r) for r in bd.channel_metrics(fm).collect())
    b = sorted(tuple(r) for r in bd.channel_metrics(fm.repartition(7, "campaign")).collect())
    c = sorted(tuple(r) for r in bd.state_summary(fm.repartition(3)).collect())
    d = sorted(tuple(r) for r in bd.state_summary(fm.coalesce(1)).collect())
    assert a == b
    assert c == d


def test_weekly_by_year_sums_to_pooled_weeks(data):
    daily = data.analysis()
    pooled = {r["week"]: r["spend"] for r in tr.weekly_performance(daily).collect()}
    by_year = tr.weekly_performance(daily, by_year=True).groupBy("week").agg(F.sum("spend").alias("s"))
    for r in by_year.collect():
        assert r["s"] == pytest.approx(pooled[r["week"]], rel=1e-12)


def test_no_python_in_any_plan(spark, sf_small):
    for fn in (model_queries.daily_combined, breakdown_queries.state_summary, breakdown_queries.top_campaigns_by_roas):
        plan = plan_of(fn(spark, sf_small))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_is_planned_as_take_ordered(spark, sf_small):
    plan = plan_of(breakdown_queries.top_campaigns_by_spend(spark, sf_small))
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    df = breakdown_queries.channel_metrics(spark, sf_small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "notes" not in text and "pulled_at" not in text


def test_date_window_reaches_the_scan(spark, sf_small):
    data = MarketingData.from_folder(spark, sf_small)
    df = data.select(model_queries.EXAMPLE_SELECTION).fm
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "GreaterThanOrEqual(date,2024-01-01)" in text


def test_daily_join_broadcasts_the_measured_day_totals(data):
    df = mdl.daily_combined(data.business(), data.marketing())
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final
    assert "CartesianProduct" not in final


@pytest.mark.parametrize(
    "query",
    [model_queries.campaign_performance, model_queries.daily_by_channel, breakdown_queries.channel_metrics,
     breakdown_queries.state_summary, breakdown_queries.channel_top_campaigns],
)
def test_fact_aggregations_combine_before_the_shuffle(spark, sf_small, query):
    """A hot key (one campaign holding a large share of rows) is reduced to one
    row per task by the partial aggregate before any row is shuffled."""
    plan = plan_of(query(spark, sf_small))
    scan_side = plan.split("Exchange hashpartitioning")[-1]
    assert "Scan parquet" in scan_side or "FileScan" in scan_side
    assert "partial_sum" in scan_side or "partial_avg" in scan_side


def test_threshold_alerts_default_to_the_benchmarks(data):
    daily = data.analysis()
    by_default = tr.threshold_alerts(daily).first()
    by_percentile = tr.percentile_alerts(daily).first()
    for c in ("high_spend_days", "low_roas_days", "low_conversion_days"):
        assert by_default[c] == by_percentile[c]


def test_half_open_date_range_falls_back_to_the_ledger_span(data):
    from adlens import Filters

    span = data.span
    resolved = data.select(Filters(start="2024-06-01")).filters
    assert (resolved.start, resolved.end) == span
