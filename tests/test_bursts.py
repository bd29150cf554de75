"""Bursts of reports.  All rows are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.errors import StreamingQueryException

from roadlens import streaming
from tests.builders import T0, rows_df, unit

DAY = dt.timedelta(days=1)
TICK = dt.timedelta(microseconds=1)


def brute_force(rows):
    """Bursts of each crash, from all its rows in order."""
    out = []
    for crash in {r["CRASH_ID"] for r in rows}:
        bursts = []
        for r in sorted((r for r in rows if r["CRASH_ID"] == crash), key=lambda r: r["LOAD_TS"]):
            if not bursts or r["LOAD_TS"] - bursts[-1][-1]["LOAD_TS"] >= DAY:
                bursts.append([])
            bursts[-1].append(r)
        out += [
            (crash, b[0]["LOAD_TS"].timestamp(), b[-1]["LOAD_TS"].timestamp(), len(b), len({r["UNIT_NBR"] for r in b}))
            for b in bursts
        ]
    return sorted(out)


def run(spark, folder, batches):
    """One run of the stream for each batch; the bursts after the last one."""
    for batch in batches:
        rows_df(spark, "units", batch).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        arrivals = streaming.unit_arrivals(spark, f"{folder}/landing")
        streaming.start_report_bursts(arrivals, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    rows = streaming.read_report_bursts(spark, f"{folder}/out").collect()
    return sorted((r[0], r[1].timestamp(), r[2].timestamp(), r[3], r[4]) for r in rows)


def test_any_batches_and_late_rows_give_the_same_bursts(spark, tmp_path):
    rng = random.Random(5)
    times = [T0, T0 + DAY - TICK, T0 + 2 * DAY - TICK, T0 + 3 * DAY]  # just joined, just apart
    rows = [unit(1, i % 3, LOAD_TS=t) for i, t in enumerate(times)]
    rows += [
        unit(rng.randrange(2, 8), rng.randrange(3), LOAD_TS=T0 + dt.timedelta(minutes=rng.randrange(30 * 1440)))
        for _ in range(150)
    ]
    rows += rows[:20]
    # Up to a day late: each row is moved back by less than that in the order of arrival.
    rows.sort(key=lambda r: r["LOAD_TS"] + rng.random() * DAY)
    want = brute_force(rows)
    assert run(spark, tmp_path / "one", [rows]) == want
    assert run(spark, tmp_path / "many", [rows[i : i + 35] for i in range(0, len(rows), 35)]) == want
    final = spark.read.parquet(str(tmp_path / "many/out/final/*"))
    assert 0 < final.count() == final.select("CRASH_ID", "first_load_ts").distinct().count() < len(want)


def test_a_new_checkpoint_is_refused(spark, tmp_path):
    run(spark, tmp_path, [[unit(1, 1)]])
    arrivals = streaming.unit_arrivals(spark, f"{tmp_path}/landing")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        streaming.start_report_bursts(arrivals, f"{tmp_path}/out", f"{tmp_path}/other").awaitTermination()
