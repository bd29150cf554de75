import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlens import streaming
from tests.builders import T0, rows_df, unit

DAY = dt.timedelta(days=1)


def _land(spark, landing, i, rows):
    rows_df(spark, "units", rows).coalesce(1).write.parquet(f"{landing}/slice-{i:04d}")


def _arrivals():
    # Made-up arrivals: a correction, an exact repeat, a late row and two
    # fatal units, spread over three landings.
    first = [
        unit(1, 1, DEATH_CNT=0, TOT_INJRY_CNT=1, CRASH_TS=T0, LOAD_TS=T0 + DAY),
        unit(1, 2, DEATH_CNT=1, TOT_INJRY_CNT=0, CRASH_TS=T0, LOAD_TS=T0 + DAY),
        unit(2, 1, DEATH_CNT=None, TOT_INJRY_CNT=2, CRASH_TS=T0 + DAY, LOAD_TS=T0 + 2 * DAY),
    ]
    second = [
        unit(1, 1, DEATH_CNT=1, TOT_INJRY_CNT=3, CRASH_TS=T0, LOAD_TS=T0 + 3 * DAY),
        unit(2, 1, DEATH_CNT=None, TOT_INJRY_CNT=2, CRASH_TS=T0 + DAY, LOAD_TS=T0 + 2 * DAY),
    ]
    third = [
        unit(3, 1, DEATH_CNT=2, TOT_INJRY_CNT=0, CRASH_TS=T0 - 60 * DAY, LOAD_TS=T0 + 4 * DAY),
        unit(1, 2, DEATH_CNT=1, TOT_INJRY_CNT=5, CRASH_TS=T0, LOAD_TS=T0 + 5 * DAY),
    ]
    return [first, second, third]


def _run_all(spark, tmp_path, start):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i, rows in enumerate(_arrivals()):
        _land(spark, landing, i, rows)
        # A new query object on every landing: each run resumes from the checkpoint.
        start(streaming.unit_arrivals(spark, f"{landing}/*", 1), out, ck).awaitTermination()
    return out


def test_ingest_appends_every_row_once(spark, tmp_path):
    out = _run_all(spark, tmp_path, streaming.start_ingest)
    assert streaming.read_ingested(spark, out).count() == 7


def test_upsert_keeps_latest_version(spark, tmp_path):
    out = _run_all(spark, tmp_path, streaming.start_upsert)
    got = {(r.CRASH_ID, r.UNIT_NBR): (r.DEATH_CNT, r.TOT_INJRY_CNT) for r in streaming.read_upserted(spark, out).collect()}
    assert got == {(1, 1): (1, 3), (1, 2): (1, 5), (2, 1): (None, 2), (3, 1): (2, 0)}


def test_daily_casualties_are_revised_by_corrections(spark, tmp_path):
    out = _run_all(spark, tmp_path, streaming.start_daily_casualties)
    got = {r.crash_date: (r.n_units, r.deaths, r.injuries) for r in streaming.read_daily_casualties(spark, out).collect()}
    assert got == {
        T0.date(): (2, 2, 8),
        (T0 + DAY).date(): (1, 0, 2),
        (T0 - 60 * DAY).date(): (1, 2, 0),
    }
    revised = spark.read.parquet(f"{out}/revised")
    assert revised.where(F.col("crash_date") == T0.date()).count() >= 2


def _stopped(spark, tmp_path, start, read, lost):
    """The result before a stop, and after a restart that replays the last
    micro-batch; of its output, the folders ``lost`` were not written yet."""
    out = _run_all(spark, tmp_path, start)
    before = sorted(map(str, read(spark, out).collect()))
    (tmp_path / "ck" / "commits" / "2").unlink()
    (tmp_path / "ck" / "commits" / ".2.crc").unlink(missing_ok=True)
    for folder in lost:
        (tmp_path / "out" / folder / "_SUCCESS").unlink()
    start(streaming.unit_arrivals(spark, f"{tmp_path}/landing/*", 1), out, str(tmp_path / "ck")).awaitTermination()
    return before, sorted(map(str, read(spark, out).collect()))


@pytest.mark.parametrize("lost", [[], ["totals/00000002"], ["totals/00000002", "versions/_commits/00000002"]])
def test_daily_casualties_count_a_replayed_batch_once(spark, tmp_path, lost):
    before, after = _stopped(spark, tmp_path, streaming.start_daily_casualties, streaming.read_daily_casualties, lost)
    assert after == before and len(after) == 3


@pytest.mark.parametrize("lost", [[], ["_commits/00000002"]])
def test_upsert_merges_a_replayed_batch_once(spark, tmp_path, lost):
    before, after = _stopped(spark, tmp_path, streaming.start_upsert, streaming.read_upserted, lost)
    assert after == before and len(after) == 4


def test_upsert_takes_a_later_arrival_with_an_equal_load_time(spark, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i, deaths in enumerate([5, 1]):
        _land(spark, landing, i, [unit(1, 1, DEATH_CNT=deaths, LOAD_TS=T0)])
        streaming.start_upsert(streaming.unit_arrivals(spark, f"{landing}/*", 1), out, ck).awaitTermination()
    assert [r.DEATH_CNT for r in streaming.read_upserted(spark, out).collect()] == [1]


def test_alerts_fire_once_per_fatal_unit(spark, tmp_path):
    out = _run_all(spark, tmp_path, streaming.start_fatal_unit_alerts)
    got = {(r.CRASH_ID, r.UNIT_NBR): r.alert_load_ts for r in streaming.read_alerts(spark, out).collect()}
    assert set(got) == {(1, 1), (1, 2), (3, 1)}
    assert got[(1, 2)].replace(tzinfo=None) == (T0 + DAY).astimezone().replace(tzinfo=None)


def test_late_report_monitor_counts_every_arrival(spark, tmp_path):
    out = _run_all(spark, tmp_path, streaming.start_late_report_monitor)
    got = {r.arrival_date: (r.n_rows, r.n_late) for r in streaming.read_late_report_counts(spark, out).collect()}
    assert sum(n for n, _ in got.values()) == 7
    assert got[(T0 + 4 * DAY).date()] == (1, 1)


def test_watermarked_days_drop_rows_after_the_allowance(spark, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    early = [unit(i, 1, DEATH_CNT=0, TOT_INJRY_CNT=1, CRASH_TS=T0 + i * DAY, LOAD_TS=T0 + i * DAY) for i in range(3)]
    later = [unit(10, 1, DEATH_CNT=1, TOT_INJRY_CNT=0, CRASH_TS=T0 + 90 * DAY, LOAD_TS=T0 + 90 * DAY)]
    too_late = [unit(11, 1, DEATH_CNT=1, TOT_INJRY_CNT=0, CRASH_TS=T0, LOAD_TS=T0 + 91 * DAY),
                unit(12, 1, DEATH_CNT=0, TOT_INJRY_CNT=0, CRASH_TS=T0 + 200 * DAY, LOAD_TS=T0 + 200 * DAY)]
    for i, rows in enumerate([early, later, too_late]):
        _land(spark, landing, i, rows)
        streaming.start_daily_casualties_watermarked(
            streaming.unit_arrivals(spark, f"{landing}/*", 1), out, ck, lateness="30 days"
        ).awaitTermination()
    got = {r.crash_date: (r.n_units, r.deaths) for r in streaming.read_watermarked_daily(spark, out).collect()}
    assert got[T0.date()] == (1, 0)
    assert (T0 + 90 * DAY).date() in got
