"""The model store: tables written once, then queried without re-parsing text."""

from __future__ import annotations

import os

from adlens import Filters, MarketingData
from adlens.operators import breakdowns as bd
from adlens.operators import summary as sm
from adlens.operators import trends as tr
from adlens.operators.aggregates import to_output
from adlens.plans.store import MODEL_TABLES, write_model


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple("" if v is None else str(v) for v in t))


def test_stored_model_answers_like_the_raw_exports(spark, sf_small, scratch_dir):
    raw = MarketingData.from_folder(spark, sf_small)
    store = write_model(raw, os.path.join(scratch_dir, "model"))
    assert sorted(os.listdir(store.folder)) == sorted(MODEL_TABLES)
    stored = store.data()
    for filters in (Filters(), Filters(start="2024-01-01", end="2024-12-31", channels=("Google",))):
        a, b = raw.select(filters), stored.select(filters)
        assert _rows(bd.channel_metrics(a.fm)) == _rows(bd.channel_metrics(b.fm))
        assert _rows(bd.state_summary(a.fm)) == _rows(bd.state_summary(b.fm))
        assert _rows(sm.kpi_summary(a.fm, a.fb)) == _rows(sm.kpi_summary(b.fm, b.fb))
        assert _rows(to_output(a.daily)) == _rows(to_output(b.daily))
        assert _rows(tr.percentile_alerts(a.daily)) == _rows(tr.percentile_alerts(b.daily))
    assert _rows(to_output(store.table("daily_combined"))) == _rows(to_output(raw.daily()))
    assert _rows(to_output(store.table("campaign_performance"))) == _rows(to_output(raw.campaigns()))


def test_stored_scans_prune_by_channel_and_date(spark, sf_small, scratch_dir):
    raw = MarketingData.from_folder(spark, sf_small)
    stored = write_model(raw, os.path.join(scratch_dir, "model"), ("marketing", "business")).data()
    fm = stored.select(Filters(start="2024-01-01", end="2024-12-31", channels=("Google",))).fm
    plan = fm._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(channel" in plan and "= Google)" in plan
    assert "PushedFilters" in plan and "GreaterThanOrEqual(date," in plan
