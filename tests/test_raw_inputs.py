"""Inputs as other tools deliver them: part files, odd CSV cells, late rows and malformed dates."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from adlens.operators.filters import Filters
from adlens.operators.model import daily_by_channel
from adlens.operators.quality import (
    distinct_export_rows,
    double_load_correction,
    late_row_restatement,
    load_loss_checks,
    rows_to_quarantine,
)
from adlens.operators.trends import campaign_spend_anomalies, monthly_performance
from adlens.plans.data import MarketingData
from adlens.plans.store import write_model
from adlens.plans.summary_queries import period_change
from adlens.sources.exports import AdExport, read_table
from adlens.streaming.daily_totals import streaming_daily_channel_totals
from compare import same_rows

EXPORT = "date string, tactic string, state string, campaign string, impression string, clicks string, spend string, attributed_revenue string, pulled_at timestamp"


def _row(date, spend="10.00", pulled=dt.datetime(2024, 1, 2, 6), clicks="2"):
    return (date, "Search", "CA", "Spring", "100", clicks, spend, "30.00", pulled)


def _ledger(spark, *days):
    schema = "date string, num_orders string, num_new_orders string, new_customers string, total_revenue string, gross_profit string, cogs string"
    return spark.createDataFrame([(d, "4", "2", "2", "100", "40", "60") for d in days], schema)


def test_streams_read_exports_stored_as_folders(spark, sf_small, scratch_dir):
    for name in ("fb_ads", "google_ads", "tiktok_ads", "business_daily"):
        table = spark.read.parquet(f"{sf_small}/{name}.parquet")
        table.repartition(2).write.parquet(f"{scratch_dir}/{name}.parquet")
    batch = daily_by_channel(MarketingData.from_folder(spark, sf_small).marketing())
    assert same_rows(streaming_daily_channel_totals(spark, scratch_dir), batch)


def test_a_stream_without_files_is_an_error(spark, scratch_dir):
    with pytest.raises(AnalysisException):
        streaming_daily_channel_totals(spark, scratch_dir)


@pytest.mark.parametrize("text", ["30/12/2024", "12/30/2024", "15/01/2024", "20/01/2024", "20240102", "2024/01/02", "soon"])
def test_a_malformed_date_fails_a_windowed_read_too(spark, text):
    raw = spark.createDataFrame([_row("2024-01-01"), _row(text)], EXPORT)
    data = MarketingData([AdExport("Facebook", raw)], _ledger(spark, "2024-01-01", "2024-01-02"))
    with pytest.raises(Exception, match="malformed date"):
        data.select(Filters()).fm.collect()


def test_dates_outside_the_window_are_left_out(spark):
    raw = spark.createDataFrame([_row(d) for d in ("1999-12-31", "2023-12-31", "2024-01-01", "2024-01-03", "2101-01-01")], EXPORT)
    data = MarketingData([AdExport("Facebook", raw)], _ledger(spark, "2024-01-01", "2024-01-02"))
    days = data.marketing(data.span).select("date").collect()
    assert [str(r["date"]) for r in days] == ["2024-01-01"]


def test_csv_cells_as_other_tools_write_them(spark, scratch_dir):
    path = os.path.join(scratch_dir, "ads.csv")
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write('Date,state,campaign,spend\n31/12/2024,NA,"say ""hi"", now",5\n2024,CA,"two\nlines",n/a\n')
    rows = read_table(spark, path, "csv", date_format="dd/MM/yyyy", multiLine=True).collect()
    assert [tuple(r) for r in rows] == [
        ("2024-12-31", None, 'say "hi", now', "5"),
        ("not in the given form: 2024", "CA", "two\nlines", None),
    ]


def test_missing_value_tokens_of_a_csv_file(spark, scratch_dir):
    tokens = ["", "NA", "N/A", "n/a", "#NA", "#N/A", "#N/A N/A", "<NA>", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan"]
    tokens += ["1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]
    kept = ["na", "None ", "-", "\\N"]
    path = os.path.join(scratch_dir, "ads.csv")
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("date,state\n" + "".join(f"2024-01-01,{t}\n" for t in tokens + kept))
    assert [r["state"] for r in read_table(spark, path, "csv").collect()] == [None] * len(tokens) + kept


def test_late_rows_restate_a_day(spark):
    late = dt.datetime(2024, 1, 9, 6)
    raw = spark.createDataFrame([_row("2024-01-01"), _row("2024-01-01"), _row("2024-01-01", "5.50", late), _row("2024-01-08", "1", late)], EXPORT)
    rows = {r["date"]: r for r in late_row_restatement([AdExport("Facebook", raw)]).collect()}
    first = rows[dt.date(2024, 1, 1)]
    assert (first["first_run"], first["last_run"], first["late_rows"]) == (dt.date(2024, 1, 2), dt.date(2024, 1, 9), 1)
    assert (first["first_spend"], first["final_spend"], first["first_clicks"], first["final_clicks"]) == (20.0, 25.5, 4, 6)
    assert (rows[dt.date(2024, 1, 8)]["late_rows"], rows[dt.date(2024, 1, 8)]["first_spend"]) == (0, 1.0)


def test_months_are_summed_before_they_are_divided(spark):
    raw = spark.createDataFrame([_row("2024-01-01"), _row("2024-01-02", "30")], EXPORT)
    data = MarketingData([AdExport("Facebook", raw)], _ledger(spark, "2024-01-01", "2024-01-02", "2025-01-01"))
    rows = [tuple(r) for r in monthly_performance(data.analysis()).collect()]
    assert rows == [
        (dt.date(2024, 1, 1), 40.0, 200.0, 60.0, 4, 1.5, 5.0, 10.0),
        (dt.date(2025, 1, 1), 0.0, 100.0, 0.0, 2, None, None, 0.0),
    ]


def test_stored_marketing_files_are_sorted_by_date(spark, sf_small, scratch_dir):
    write_model(MarketingData.from_folder(spark, sf_small), f"{scratch_dir}/model", ("marketing",))
    files = [os.path.join(d, f) for d, _, names in os.walk(f"{scratch_dir}/model/marketing") for f in names if f.endswith(".parquet")]
    for file in files:
        dates = pq.ParquetFile(file).read(columns=["date"])["date"].to_pylist()
        assert dates == sorted(dates)
    assert files


def test_load_losses_are_counted_and_quarantined(spark):
    # Deliberately faulty cells, made up for this test.
    faulty = [
        _row("30/12/2024", "$1,234.50"),
        _row("2023-02-30", "12.00 USD"),
        _row("2024-01-01", "1e14", clicks="9223372036854775808"),
        _row("2024-01-01", "-99999999999999.5", clicks="1e400"),
        _row(None, None, clicks="many"),
    ]
    sources = {"ads": spark.createDataFrame(faulty, EXPORT), "ledger": _ledger(spark, "2024-01-01")}
    rows = {(r["source"], r["column_name"]): tuple(r)[2:] for r in load_loss_checks(sources).collect()}
    assert rows["ads", "date"] == (5, 2, 0, 0, 0.0)
    assert rows["ads", "spend"] == (5, 0, 1, 2, 1246.5)
    assert rows["ads", "clicks"] == (5, 0, 2, 0, 0.0)
    assert rows["ads", "impression"] == rows["ads", "attributed_revenue"] == (5, 0, 0, 0, 0.0)
    assert len(rows) == 5 + 7 and rows["ledger", "num_orders"] == (1, 0, 0, 0, 0.0)
    assert rows_to_quarantine(sources).count() == 4


def test_rows_loaded_twice_count_once(spark):
    later = dt.datetime(2024, 1, 3, 6)
    rows = [_row("2024-01-01")] * 3 + [_row("2024-01-01", pulled=later), _row("2024-01-02")]
    once = distinct_export_rows([AdExport("Facebook", spark.createDataFrame(rows, EXPORT))])
    assert once.count() == 3
    assert [tuple(r) for r in double_load_correction(once).collect()] == [
        (dt.date(2024, 1, 1), "Facebook", 2, 400, 200, 8, 4, 40.0, 20.0, 120.0, 60.0)
    ]


def test_kpis_against_the_period_before(spark):
    raw = spark.createDataFrame([_row("2024-01-02"), _row("2024-01-03", "20"), _row("2024-01-04", "20")], EXPORT)
    data = MarketingData([AdExport("Facebook", raw)], _ledger(spark, "2024-01-02", "2024-01-03", "2024-01-04"))
    rows = {r["metric"]: tuple(r)[1:] for r in period_change(data, dt.date(2024, 1, 3), dt.date(2024, 1, 4)).collect()}
    assert len(rows) == 10
    assert rows["total_spend"] == (40.0, 10.0, 30.0, 3.0)
    assert rows["total_orders"] == (8.0, 4.0, 4.0, 1.0)
    assert rows["overall_roas"] == (1.5, 3.0, -1.5, -0.5)
    empty = period_change(data, dt.date(2025, 1, 1), dt.date(2025, 1, 2)).collect()
    assert {tuple(r)[1:] for r in empty} == {(0.0, 0.0, 0.0, None)}


def test_campaign_days_far_from_their_last_four_weeks(spark):
    def day(n):
        return dt.date(2024, 1, 1) + dt.timedelta(days=n)

    # 28 days of 9 and 11 by turns, a usual day, a day without rows, and a usual day again.
    spend = {n: "9" if n % 2 else "11" for n in range(29)} | {30: "9"}
    raw = spark.createDataFrame([_row(str(day(n)), s) for n, s in spend.items()], EXPORT)
    marketing = MarketingData([AdExport("Facebook", raw)], _ledger(spark, "2024-01-01")).marketing()
    (found,) = campaign_spend_anomalies(marketing).collect()
    assert (found["date"], found["spend"]) == (day(29), 0.0)
    assert (found["expected_spend"], found["deviations"]) == (pytest.approx(10.0), pytest.approx(-10.0))
