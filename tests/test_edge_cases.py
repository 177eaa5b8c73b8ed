"""Hand-worked cases on tiny made-up exports and ledger, read from CSV.

The rows are invented for these tests.  They exercise untidy headers, the
singular ``impression`` header, a missing clicks column, an unparseable cell,
a missing state, revenue without spend, a zero day, a day with no new
customers, an ``N/A`` revenue and an ad day outside the ledger.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adlens import Filters, MarketingData
from adlens.operators import breakdowns as bd
from adlens.operators import model as mdl
from adlens.operators import summary as sm
from adlens.operators import trends as tr
from adlens.operators.aggregates import to_output

BUSINESS_CSV = """date,# of orders,# of new orders,new customers,total revenue,gross profit,COGS
2024-12-30,10,4,5,1000,600,400
2024-12-31,0,0,0,0,0,0
2025-01-01,20,8,0,3000,1500,1500
2025-01-02,5,1,1,N/A,100,100
"""

FACEBOOK_CSV = """date,tactic,state,campaign,impression,clicks,spend,attributed revenue
2024-12-30,Prospecting,CA,fb-1,1000,50,100,400
2024-12-30,Prospecting,CA,fb-1,0,0,0,50
2025-01-01,Prospecting,CA,fb-1,2000,20,300,300
"""

GOOGLE_CSV = """Date, Spend ,Attributed-Revenue,Impressions,Clicks,Campaign,State,Tactic,notes
2024-12-30,50,510,500,10,g-1,NY,Search,x
2025-01-01,100,200,1000,oops,g-2,,Search,y
"""

TIKTOK_CSV = """date,tactic,state,campaign,impression,spend,attributed revenue
2025-01-01,Display,TX,t-1,400,20,190
2025-01-03,Display,TX,t-1,400,20,20
"""

EXPORTS = (("Facebook", "Facebook"), ("Google", "Google"), ("TikTok", "TikTok"))


def write_case(folder: str, business: str = BUSINESS_CSV, facebook: str = FACEBOOK_CSV,
               google: str = GOOGLE_CSV, tiktok: str = TIKTOK_CSV) -> str:
    for name, text in (("business", business), ("Facebook", facebook), ("Google", google), ("TikTok", tiktok)):
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
    return folder


def load(spark, folder: str) -> MarketingData:
    return MarketingData.from_folder(spark, folder, fmt="csv", exports=EXPORTS, ledger="business")


@pytest.fixture()
def data(spark, scratch_dir):
    return load(spark, write_case(scratch_dir))


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_union_keeps_every_row_and_default_filter_keeps_five(data):
    assert data.marketing().count() == 7
    assert data.select().fm.count() == 5


def test_headers_and_cells_are_coerced(data):
    google = data.marketing().where(F.col("channel") == "Google").orderBy("date").collect()
    assert [r["clicks"] for r in google] == [10, 0]
    assert google[1]["state"] is None
    tiktok = data.marketing().where(F.col("channel") == "TikTok").collect()
    assert {r["clicks"] for r in tiktok} == {0}
    business = data.business().orderBy("date").collect()
    assert business[3]["total_revenue"] == 0
    assert business[3]["aov"] == 0.0
    assert business[1]["aov"] is None


def test_daily_join_fills_and_guards(data):
    daily = to_output(data.daily()).orderBy("date").collect()
    assert [r["spend"] for r in daily] == [150.0, 0.0, 420.0, 0.0]
    assert [round(r["roas"], 6) for r in daily] == [6.4, 0.0, 1.642857, 0.0]
    assert [r["mer"] is None for r in daily] == [False, True, False, True]
    assert [r["aov"] for r in daily][1] == 0.0


def test_campaign_lines_drop_null_state(data):
    lines = to_output(data.campaigns())
    assert lines.count() == 3
    fb = lines.where(F.col("campaign") == "fb-1").first()
    assert fb["roas"] == pytest.approx(1.875)


def test_kpis(data):
    sel = data.select()
    k = sm.kpi_summary(sel.fm, sel.fb).first()
    assert k["total_spend"] == 570.0
    assert k["total_attributed_revenue"] == 1600.0
    assert k["total_revenue"] == 4000.0
    assert k["overall_roas"] == pytest.approx(2.807018, abs=1e-6)
    assert k["mer"] == pytest.approx(7.017544, abs=1e-6)
    assert k["cac"] == pytest.approx(95.0)


def test_ratio_of_sums_and_mean_of_ratios_differ(data):
    fm = data.select().fm
    assert bd.channel_metrics(fm).where(F.col("channel") == "Facebook").first()["roas"] == pytest.approx(1.75)
    top = bd.channel_top_campaigns(fm, "Facebook").first()
    assert top["roas"] == pytest.approx(2.5)


def test_state_summary_ranks_numbers_not_text(data):
    ranked = rows(bd.state_summary(data.select().fm), "rank", "state", "roas")
    assert [(r, s) for r, s, _ in ranked] == [(1, "NY"), (2, "TX"), (3, "CA")]
    assert [round(x, 6) for _, _, x in ranked] == [10.2, 9.5, 1.75]


def test_weeks_span_the_new_year(data):
    weekly = tr.weekly_performance(data.select().daily).collect()
    assert [r["week"] for r in weekly] == [1]
    by_year = tr.weekly_performance(data.select().daily, by_year=True).collect()
    assert [(r["week_year"], r["week"]) for r in by_year] == [(2025, 1)]


def test_unit_economics_skip_undefined_days(data):
    assert tr.unit_economics_summary(data.select().daily).first()["avg_cpa"] == pytest.approx(15.0)


def test_percentiles_and_alerts(data):
    alerts = tr.percentile_alerts(data.select().daily).first()
    assert alerts["spend_p75"] == pytest.approx(217.5)
    assert alerts["high_spend_days"] == 1
    assert alerts["roas_p25"] == 0.0
    assert alerts["low_roas_days"] == 0


def test_attribution_shares_need_not_sum_to_one(data):
    sel = data.select()
    total = sum(r["attribution_pct"] for r in sm.channel_attribution(sel.attribution).collect())
    assert total == pytest.approx(1600 / 1650)
    shares = sum(r["share"] for r in sm.attribution_share(sel.attribution).collect())
    assert shares == pytest.approx(1.0)


def test_business_insights(data):
    sel = data.select()
    row = sm.business_insights(sel.fm, sel.fb).first()
    assert row["attribution_pct"] == pytest.approx(40.0)
    assert row["attribution_label"] == "strong"
    assert row["avg_order_value"] == pytest.approx(114.285714, abs=1e-6)
    assert (row["best_channel"], row["best_roas"]) == ("TikTok", pytest.approx(9.5))


def test_empty_selection_gives_zero_kpis_and_one_insight_row(data):
    sel = data.select(Filters(channels=()))
    assert sel.fm.count() == 0
    k = sm.kpi_summary(sel.fm, sel.fb).first()
    assert (k["total_spend"], k["overall_roas"], k["mer"]) == (0.0, 0.0, 0.0)
    insight = sm.business_insights(sel.fm, sel.fb).collect()
    assert len(insight) == 1 and insight[0]["best_channel"] is None
    totals = bd.channel_totals(sel.fm, "Facebook").first()
    assert (totals["spend"], totals["roas"]) == (0.0, 0.0)


def test_roas_filter_off_keeps_zero_spend_rows(data):
    assert data.select(Filters(min_roas=None)).fm.count() == 6


def test_tied_rankings_break_by_keys(spark, scratch_dir):
    facebook = """date,tactic,state,campaign,impression,clicks,spend,attributed revenue
2024-12-30,Prospecting,CA,b,100,1,10,20
2024-12-30,Prospecting,CA,a,100,1,10,20
2024-12-30,Prospecting,AZ,c,100,1,10,20
"""
    data = load(spark, write_case(scratch_dir, facebook=facebook))
    top = rows(bd.channel_top_campaigns(data.select().fm, "Facebook"), "rank", "state", "campaign")
    assert top == [(1, "AZ", "c"), (2, "CA", "a"), (3, "CA", "b")]


def test_duplicated_business_date_gets_full_totals_twice(spark, scratch_dir):
    business = BUSINESS_CSV + "2024-12-30,10,4,5,1000,600,400\n"
    data = load(spark, write_case(scratch_dir, business=business))
    daily = to_output(data.daily())
    assert daily.count() == 5
    spends = [r["spend"] for r in daily.where(F.col("date") == dt.date(2024, 12, 30)).collect()]
    assert spends == [150.0, 150.0]


def test_negative_spend_fails_default_filter(spark, scratch_dir):
    facebook = """date,tactic,state,campaign,impression,clicks,spend,attributed revenue
2024-12-30,Prospecting,CA,fb-1,1000,50,-100,400
2024-12-30,Prospecting,CA,fb-1,1000,50,100,-5
"""
    data = load(spark, write_case(scratch_dir, facebook=facebook))
    assert data.select(Filters(channels=("Facebook",))).fm.count() == 0


def test_same_week_number_of_two_years_is_pooled(spark, scratch_dir):
    business = """date,# of orders,# of new orders,new customers,total revenue,gross profit,COGS
2023-05-15,1,1,1,10,5,5
2024-05-13,1,1,1,20,5,5
"""
    data = load(spark, write_case(scratch_dir, business=business))
    pooled = tr.weekly_performance(data.analysis()).collect()
    assert [(r["week"], r["total_revenue"]) for r in pooled] == [(20, 30.0)]
    split = tr.weekly_performance(data.analysis(), by_year=True).collect()
    assert [(r["week_year"], r["total_revenue"]) for r in split] == [(2023, 10.0), (2024, 20.0)]


@pytest.mark.parametrize("attributed, label", [(300, "moderate"), (150, "weak"), (301, "strong")])
def test_attribution_label_boundaries(spark, scratch_dir, attributed, label):
    business = """date,# of orders,# of new orders,new customers,total revenue,gross profit,COGS
2024-12-30,10,4,5,1000,600,400
"""
    facebook = f"""date,tactic,state,campaign,impression,clicks,spend,attributed revenue
2024-12-30,Prospecting,CA,fb-1,1000,50,100,{attributed}
"""
    empty_tiktok = "date,tactic,state,campaign,impression,spend,attributed revenue\n"
    empty_google = "date,campaign,state,tactic,impressions,clicks,spend,attributed_revenue\n"
    data = load(spark, write_case(scratch_dir, business=business, facebook=facebook,
                                  google=empty_google, tiktok=empty_tiktok))
    sel = data.select()
    assert sm.business_insights(sel.fm, sel.fb).first()["attribution_label"] == label


def test_constant_metric_lands_in_bin_zero(spark, scratch_dir):
    business = """date,# of orders,# of new orders,new customers,total revenue,gross profit,COGS
2024-12-30,10,4,5,1000,600,400
2024-12-31,10,4,5,1000,600,400
"""
    facebook = """date,tactic,state,campaign,impression,clicks,spend,attributed revenue
2024-12-30,Prospecting,CA,fb-1,1000,50,100,400
2024-12-31,Prospecting,CA,fb-1,1000,50,100,400
"""
    data = load(spark, write_case(scratch_dir, business=business, facebook=facebook,
                                  google=GOOGLE_CSV.splitlines()[0] + "\n",
                                  tiktok=TIKTOK_CSV.splitlines()[0] + "\n"))
    hist = tr.metric_histogram(data.analysis()).where(F.col("metric") == "spend").collect()
    assert [(r["bin"], r["days"], r["bin_start"], r["bin_end"]) for r in hist] == [(0, 2, 100.0, 100.0)]


def test_missing_required_column_fails_naming_it(spark, scratch_dir):
    tiktok = "date,tactic,state,campaign,impression,spend\n2025-01-01,Display,TX,t-1,400,20\n"
    google = "date,campaign,state,tactic,impressions,clicks,spend\n2025-01-01,g,NY,Search,1,1,1\n"
    facebook = "date,tactic,state,campaign,impression,clicks,spend\n2025-01-01,P,CA,f,1,1,1\n"
    data = load(spark, write_case(scratch_dir, facebook=facebook, google=google, tiktok=tiktok))
    with pytest.raises(ValueError, match="attributed_revenue"):
        data.marketing()


def test_malformed_date_fails_the_load(spark, scratch_dir):
    facebook = FACEBOOK_CSV + "30/12/2024,Prospecting,CA,fb-1,1,1,1,1\n"
    data = load(spark, write_case(scratch_dir, facebook=facebook))
    with pytest.raises(Exception, match="malformed date"):
        data.marketing().collect()


def test_daily_model_keeps_ledger_row_count(data):
    assert mdl.daily_combined(data.business(), data.marketing()).count() == data.business().count()
