"""The one-pass dashboard: views derived from the cube equal the same views
computed straight from the ad rows, and a refresh materialises every view."""

from __future__ import annotations

import re

import pytest

from adlens import Filters, MarketingData
from adlens.operators import breakdowns as bd
from adlens.operators import filters as flt
from adlens.operators import summary as sm
from adlens.operators import trends as tr
from adlens.operators.aggregates import to_output
from adlens.plans import breakdown_queries, daily_queries, model_queries, report_queries, summary_queries
from adlens.plans.dashboard import build_dashboard, dashboard_refresh, dashboard_refresh_views, view_totals


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, 9) if isinstance(v, float) else v for v in r))
    return sorted(out, key=lambda t: tuple("" if v is None else str(v) for v in t))


def _direct_views(data: MarketingData, filters: Filters) -> dict:
    sel = data.select(filters)
    campaigns = data.campaigns()
    top = bd.top_campaigns(campaigns, by="roas", n=10)
    return {
        "kpi_summary": sm.kpi_summary(sel.fm, sel.fb),
        "channel_metrics": bd.channel_metrics(sel.fm),
        "state_summary": bd.state_summary(sel.fm),
        "tactic_roas_ranking": bd.tactic_roas_ranking(sel.fm),
        "channel_top_campaigns": bd.channel_top_campaigns(sel.fm, "Facebook"),
        "channel_daily": bd.channel_daily(sel.fm, "Facebook"),
        "top_campaigns": top,
        "campaign_performance": to_output(campaigns),
        "daily_analysis": to_output(sel.daily),
        "percentile_alerts": tr.percentile_alerts(sel.daily),
        "channel_attribution": sm.channel_attribution(sel.attribution),
        "business_insights": sm.business_insights(sel.fm, sel.fb),
        "dimension_values": flt.dimension_values(data.marketing()),
        "filter_summary": flt.filter_summary(flt.flag_selected(data.marketing(), sel.filters), sel.fb, sel.filters),
    }


@pytest.mark.parametrize("folder_fixture", ["sf_small", "odd_dir"])
@pytest.mark.parametrize(
    "filters",
    [Filters(), Filters(start="2024-01-01", end="2024-12-31", states=("CA", "TX"), min_roas=1.0, min_spend=10)],
    ids=["default", "explicit"],
)
def test_cube_views_equal_direct_views(spark, request, folder_fixture, filters):
    data = MarketingData.from_folder(spark, request.getfixturevalue(folder_fixture))
    resolved = filters.resolved(data.span)
    views = build_dashboard(data, resolved)
    for name, direct in _direct_views(data, resolved).items():
        assert _rows(views[name]) == _rows(direct), name


def test_refresh_materialises_every_view(spark, sf_small):
    result = {r["view"]: r for r in dashboard_refresh(spark, sf_small).collect()}
    assert len(result) == 39
    assert result["channel_metrics"]["rows"] == 3
    assert result["kpi_summary"]["rows"] == 1
    assert result["daily_analysis"]["rows"] == MarketingData.from_folder(spark, sf_small).business().count()
    back = spark.read.parquet(result["state_summary"]["path"])
    assert back.count() == result["state_summary"]["rows"]


def test_each_listed_view_has_the_totals_of_the_query_so_named(spark, odd_dir):
    listed = {r["view"]: tuple(r)[1:] for r in dashboard_refresh_views(spark, odd_dir).collect()}
    assert len(listed) == 35
    modules = (breakdown_queries, daily_queries, model_queries, report_queries, summary_queries)
    for name, totals in listed.items():
        query = next(getattr(m, name) for m in modules if hasattr(m, name))
        assert totals == view_totals(query(spark, odd_dir)), name
    assert listed["channel_metrics"] == listed["export_channel_report"]
    assert listed["revenue_spend_trend"][1:] == listed["weekly_performance"][1:] == listed["export_daily_report"][1:]


@pytest.mark.parametrize(
    "query",
    [
        model_queries.value_bounds,
        model_queries.filter_summary,
        summary_queries.channel_attribution,
        summary_queries.attribution_share,
        summary_queries.attribution_funnel,
        summary_queries.filtered_attribution_funnel,
        summary_queries.business_insights,
        summary_queries.filtered_business_insights,
    ],
    ids=lambda query: query.__name__,
)
def test_each_export_is_read_once(spark, sf_small, query):
    plan = query(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    # Only the exports have campaigns; each relation lists its columns.
    relations = [re.sub(r"#\d+L?", "", found) for found in re.findall(r"Relation \[(date#.*campaign.*)\]", plan)]
    assert 2 <= len(relations) == len(set(relations)) <= 3
