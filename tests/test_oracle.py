"""Every query with reference SQL returns the same columns, types and rows as
that SQL run in DuckDB over the same raw tables."""

from __future__ import annotations

import importlib
import os

import pytest
from compare import assert_matches, data_root

QUERY_MODULES = (
    "adlens.plans.model_queries",
    "adlens.plans.breakdown_queries",
    "adlens.plans.daily_queries",
    "adlens.plans.summary_queries",
    "adlens.plans.report_queries",
    "adlens.plans.quality_queries",
    "adlens.streaming.daily_totals",
    "adlens.streaming.campaigns",
    "adlens.streaming.incremental",
)


def _cases():
    cases = []
    for module_name in QUERY_MODULES:
        module = importlib.import_module(module_name)
        for attr in sorted(vars(module)):
            if not attr.endswith("_SQL") or attr.startswith("_"):
                continue
            query = attr[: -len("_SQL")].lower()
            fn = getattr(module, query, None)
            if callable(fn) and getattr(fn, "__module__", None) == module_name:
                cases.append(pytest.param(fn, getattr(module, attr), id=query))
    return cases


CASES = _cases()


def test_every_query_module_has_cases():
    assert len(CASES) >= 65


@pytest.mark.parametrize("query, sql", CASES)
def test_matches_reference_sql(spark, query, sql):
    folder = os.path.join(data_root(), "sf0.001")
    assert_matches(query(spark, folder), folder, sql)


# Tables with NULL keys, repeated rows and repeated ledger dates.
ODD_SUBSET = {
    "marketing_rows", "business_rows", "daily_combined", "campaign_performance", "default_filtered_marketing",
    "channel_metrics", "state_summary", "tactic_roas_ranking", "channel_top_campaigns", "dimension_values",
    "filter_summary", "kpi_summary", "daily_analysis", "percentile_alerts", "metric_histogram",
    "value_bounds", "channel_attribution", "attribution_share", "attribution_funnel",
    
    "business_insights", "ad_export_measure_checks", "ad_export_row_checks", "business_ledger_checks",
}


@pytest.mark.parametrize("query, sql", [c for c in CASES if c.id in ODD_SUBSET])
def test_matches_reference_sql_on_odd_rows(spark, query, sql):
    folder = os.path.join(data_root(), "odd")
    assert_matches(query(spark, folder), folder, sql)
