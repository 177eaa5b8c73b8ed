"""CSV round trips, streams that stop and resume, incremental merges and
validation counts on small inputs built here."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from compare import same_rows
from pyspark.sql import functions as F

from adlens import MarketingData
from adlens.operators import quality as qc
from adlens.operators.aggregates import to_output
from adlens.operators.model import campaign_performance, daily_by_channel
from adlens.sources.exports import AdExport
from adlens.sources.reports import read_report, write_report
from adlens.streaming.campaigns import campaign_performance_table, start_campaign_performance
from adlens.streaming.daily_totals import daily_channel_totals_table, start_daily_channel_totals
from adlens.streaming.incremental import IncrementalDailyModel, export_batches
from adlens.streaming.store import KeyedLog

# Campaign names invented for the test: commas, quotes, a newline, trailing
# spaces, empty text, NULL and non-Latin text.
NAMES = ["plain", "a, b", 'say "hi"', "two\nlines", "trailing  ", "", None, "Été 🎉 키"]


def _key(row):
    return tuple("" if v is None else str(v) for v in row)


def test_csv_report_round_trip_keeps_text_exactly(spark, scratch_dir):
    df = spark.createDataFrame(
        [(n, i, i * 0.1 if i % 2 else None, dt.date(2024, 1, 1 + i)) for i, n in enumerate(NAMES)],
        "campaign string, n bigint, x double, d date",
    )
    path = write_report(df, os.path.join(scratch_dir, "report"))
    back = read_report(spark, path, df.schema)
    assert back.columns == df.columns
    assert same_rows(back, df)


def test_report_writer_never_replaces_a_folder(spark, scratch_dir):
    df = spark.createDataFrame([(1,)], "n int")
    path = write_report(df, os.path.join(scratch_dir, "once"))
    with pytest.raises(Exception):
        write_report(df, path)


def test_keyed_log_replay_is_idempotent(spark, scratch_dir):
    schema = "k string, v bigint"
    log = KeyedLog(spark, os.path.join(scratch_dir, "log"), ["k"], spark.createDataFrame([], schema).schema)
    first = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    log.append(first, 0)
    log.append(first, 0)
    log.append(spark.createDataFrame([("a", 5)], schema), 1)
    assert sorted(tuple(r) for r in log.current().collect()) == [("a", 5), ("b", 2)]


@pytest.fixture(scope="module")
def arrivals(spark, sf_small, tmp_path_factory):
    """Each export of the small data set cut into files by export month, in
    pulled_at order, as if the exports arrived over time."""
    root = str(tmp_path_factory.mktemp("arrivals"))
    data = MarketingData.from_folder(spark, sf_small)
    folders = []
    for e in data.exports:
        months = sorted(
            r[0] for r in e.raw.select(F.date_trunc("MONTH", "pulled_at")).distinct().collect()
        )
        folder = os.path.join(root, e.channel)
        for i, m in enumerate(months):
            nxt = months[i + 1] if i + 1 < len(months) else None
            part = e.raw.where(F.col("pulled_at") >= F.lit(m))
            if nxt is not None:
                part = part.where(F.col("pulled_at") < F.lit(nxt))
            part.coalesce(1).write.parquet(os.path.join(root, "staging", e.channel, f"{i:04d}"))
        folders.append((folder, e.channel, len(months)))
    return root, folders, data


def _publish(root, channel, folder, upto):
    """Move the first ``upto`` staged files into the stream folder."""
    os.makedirs(folder, exist_ok=True)
    staging = os.path.join(root, "staging", channel)
    for name in sorted(os.listdir(staging))[:upto]:
        src = os.path.join(staging, name)
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                target = os.path.join(folder, f"{name}.parquet")
                if not os.path.exists(target):
                    os.link(os.path.join(src, f), target)


def test_stream_stops_and_resumes_without_loss_or_double_count(spark, arrivals, scratch_dir):
    root, folders, data = arrivals
    sources = [(folder, None, channel) for folder, channel, _ in folders]
    table, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    for folder, channel, n in folders:
        _publish(root, channel, folder, n // 2)
    start_daily_channel_totals(spark, sources, table, checkpoint, max_files_per_trigger=3).awaitTermination()
    partial = daily_channel_totals_table(spark, table).count()
    for folder, channel, n in folders:
        _publish(root, channel, folder, n)
    start_daily_channel_totals(spark, sources, table, checkpoint, max_files_per_trigger=5).awaitTermination()
    # Running again with nothing new changes nothing.
    start_daily_channel_totals(spark, sources, table, checkpoint).awaitTermination()
    result = daily_channel_totals_table(spark, table)
    expected = daily_by_channel(data.marketing())
    assert 0 < partial <= result.count()
    assert same_rows(result, expected)


def test_campaign_stream_equals_batch(spark, arrivals, scratch_dir):
    root, folders, data = arrivals
    for folder, channel, n in folders:
        _publish(root, channel, folder, n)
    sources = [(folder, None, channel) for folder, channel, _ in folders]
    table, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    start_campaign_performance(spark, sources, table, checkpoint, max_files_per_trigger=10).awaitTermination()
    assert same_rows(campaign_performance_table(spark, table), campaign_performance(data.marketing()))


def test_incremental_merges_equal_full_build_and_reruns_are_noops(spark, sf_small, scratch_dir):
    data = MarketingData.from_folder(spark, sf_small)
    model = IncrementalDailyModel(spark, os.path.join(scratch_dir, "model"), data.ledger_raw)
    batches = list(export_batches(data.exports, period="year"))
    assert len(batches) > 2
    for batch_id, batch in batches[:2]:
        assert model.merge(batch_id, batch)
    # A second handle on the same folder resumes from the merge log.
    resumed = IncrementalDailyModel(spark, os.path.join(scratch_dir, "model"), data.ledger_raw)
    assert not resumed.merge(*batches[1])
    for batch_id, batch in batches[2:]:
        resumed.merge(batch_id, batch)
    assert same_rows(resumed.daily_combined(), to_output(data.daily()))
    assert same_rows(resumed.daily_by_channel().drop("roas"), daily_by_channel(data.marketing()).drop("roas"))


def _ledger_of(spark, *days):
    """Ledger rows invented for the test: (date, orders)."""
    rows = [(d, str(n), "1", "1", "10", "5", "5") for d, n in days]
    columns = "date,num_orders,num_new_orders,new_customers,total_revenue,gross_profit,cogs"
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split(",")))


def _ads_of(spark, *days):
    """Export rows invented for the test: (date, spend)."""
    columns = "date string, tactic string, state string, campaign string, impression string, clicks string"
    rows = [(d, "t", "CA", "c", "1", "1", str(spend), "2") for d, spend in days]
    return [AdExport("Facebook", spark.createDataFrame(rows, f"{columns}, spend string, attributed_revenue string"))]


def _days(model, as_of=None):
    return sorted((str(r["date"]), r["orders"], r["spend"]) for r in model.daily_combined(as_of).collect())


def test_the_ledger_grows_and_is_restated(spark, scratch_dir, monkeypatch):
    model = IncrementalDailyModel(spark, os.path.join(scratch_dir, "model"))
    first = _ledger_of(spark, ("2024-01-01", 1), ("2024-01-02", 2), ("2024-01-02", 2))
    assert model.merge("first", _ads_of(spark, ("2024-01-01", 5), ("2024-01-03", 7)), first)
    after_first = [("2024-01-01", 1, 5.0), ("2024-01-02", 2, 0.0), ("2024-01-02", 2, 0.0)]
    assert _days(model) == after_first

    # A merge that stops before it is logged changes nothing that readers see.
    restated = _ledger_of(spark, ("2024-01-02", 9), ("2024-01-03", 3))
    ads = _ads_of(spark, ("2024-01-01", 1))
    with monkeypatch.context() as broken:
        broken.setattr(model, "_record", lambda *_: (_ for _ in ()).throw(RuntimeError("executor lost")))
        with pytest.raises(RuntimeError):
            model.merge("second", ads, restated)
    again = IncrementalDailyModel(spark, os.path.join(scratch_dir, "model"))
    assert _days(model) == _days(again) == after_first

    assert again.merge("second", ads, restated)
    assert not again.merge("second", ads, restated)
    after_second = [("2024-01-01", 1, 6.0), ("2024-01-02", 9, 0.0), ("2024-01-03", 3, 7.0)]
    assert _days(again) == after_second
    assert again.merge("the ledger of the second again", [], restated)
    assert _days(again) == after_second
    assert _days(again, as_of="first") == after_first


def test_measure_checks_count_bad_cells(spark):
    # Made-up export rows with known dirty cells.
    raw = spark.createDataFrame(
        [("2024-01-01", "10", "-5", "$3", None), ("2024-01-02", "N/A", "", "1e2", "-1.5"),
         ("2024-01-03", None, "2", "4", "1,000")],
        "date string, impression string, clicks string, spend string, `Attributed Revenue` string",
    )
    out = {r["measure"]: r for r in qc.ad_export_measure_checks([AdExport("Facebook", raw)]).collect()}
    assert (out["impressions"]["null_cells"], out["impressions"]["unparseable_cells"]) == (1, 1)
    assert (out["clicks"]["unparseable_cells"], out["clicks"]["negative_values"]) == (1, 1)
    assert (out["spend"]["unparseable_cells"], out["spend"]["negative_values"]) == (1, 0)
    assert (out["attributed_revenue"]["null_cells"], out["attributed_revenue"]["negative_values"]) == (1, 1)
    assert all(r["rows"] == 3 and r["column_present"] for r in out.values())


def test_row_checks_count_repeats_nulls_and_days_outside(spark):
    # Made-up export and ledger rows.
    ts = dt.datetime(2024, 1, 2, 3, 4, 5, 6)
    raw = spark.createDataFrame(
        [("2024-01-01", None, "CA", "c", ts), ("2024-01-01", None, "CA", "c", ts),
         ("2024-01-01", "P", "", "c", ts), ("2023-12-31", "P", None, "c", ts),
         ("2024-01-01", "P", "CA", "c", ts.replace(microsecond=7))],
        "date string, tactic string, state string, campaign string, pulled_at timestamp",
    )
    ledger = spark.createDataFrame([("2024-01-01",), ("2024-01-05",)], "date string")
    row = qc.ad_export_row_checks([AdExport("Facebook", raw)], ledger).first()
    assert (row["rows"], row["repeated_rows"], row["null_state_rows"], row["null_tactic_rows"]) == (5, 1, 1, 2)
    assert row["outside_ledger_rows"] == 1


def test_ledger_checks(spark):
    # A made-up ledger: a repeated date, a restated date, a gap and bad cells.
    cols = "date string, num_orders string, num_new_orders string, new_customers string, " \
           "total_revenue string, gross_profit string, cogs string"
    raw = spark.createDataFrame(
        [("2024-01-01", "1", "1", "1", "10", "5", "5"), ("2024-01-01", "1", "1", "1", "10", "5", "5"),
         ("2024-01-02", "1", "1", "1", "10", "5", "5"), ("2024-01-02", "2", "1", "1", "N/A", "5", None),
         ("2024-01-05", "1", "1", "1", "1,234.50", "5", "5")],
        cols,
    )
    row = qc.business_ledger_checks(raw).first()
    assert tuple(row) == (5, 3, 2, 1, 2, 1, 2)
