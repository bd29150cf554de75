import datetime as dt

import pytest

from roadlens.plans import upsert
from tests.builders import T0, rows_df, unit

DAY = dt.timedelta(days=1)


def _batches(spark):
    # Made-up batches: a correction, a tie on LOAD_TS, an older arrival.
    b0 = [unit(1, 1, DEATH_CNT=0, LOAD_TS=T0), unit(2, 1, DEATH_CNT=0, LOAD_TS=T0)]
    b1 = [unit(1, 1, DEATH_CNT=1, LOAD_TS=T0 + DAY), unit(2, 1, DEATH_CNT=5, LOAD_TS=T0),
          unit(3, 1, DEATH_CNT=0, LOAD_TS=T0 + DAY)]
    b2 = [unit(1, 1, DEATH_CNT=9, LOAD_TS=T0), unit(4, 2, DEATH_CNT=2, LOAD_TS=T0 + 2 * DAY)]
    return [(f"b{i}", rows_df(spark, "units", rows)) for i, rows in enumerate([b0, b1, b2])]


def _state(df):
    return {(r.CRASH_ID, r.UNIT_NBR): (r.DEATH_CNT, r.LOAD_TS) for r in df.collect()}


def test_merge_rules_and_restart(spark, tmp_path):
    store = str(tmp_path / "store")
    batches = _batches(spark)
    assert upsert.apply_batches(spark, store, batches, stop_after=1, buckets=4).count() == 2
    final = _state(upsert.apply_batches(spark, store, batches, buckets=4))
    assert {k: v[0] for k, v in final.items()} == {(1, 1): 1, (2, 1): 5, (3, 1): 0, (4, 2): 2}
    # A further run has nothing left to apply and changes nothing.
    assert _state(upsert.apply_batches(spark, store, batches, buckets=4)) == final


def test_a_stop_before_the_commit_loses_nothing(spark, tmp_path):
    store = str(tmp_path / "store")
    batches = _batches(spark)
    once = _state(upsert.apply_batches(spark, str(tmp_path / "once"), batches, buckets=4))
    before = _state(upsert.apply_batches(spark, store, batches[:2], buckets=4))
    # The third batch's rows are written but its commit entry is not, or only begun.
    partial = batches[2][1].withColumn(upsert.BUCKET_COLUMN, upsert.unit_bucket(4))
    partial.write.partitionBy(upsert.BUCKET_COLUMN).parquet(f"{store}/data/00000002-stopped")
    (tmp_path / "store" / "_commits" / "00000002").mkdir()
    assert _state(upsert.read_store(spark, store)) == before
    assert _state(upsert.apply_batches(spark, store, batches, buckets=4)) == once


def test_empty_batch_and_another_bucket_count(spark, tmp_path):
    store = str(tmp_path / "store")
    none = ("none", rows_df(spark, "units", []))
    batches = [none, *_batches(spark), ("none again", none[1])]
    assert upsert.apply_batches(spark, store, batches[:1], buckets=4).count() == 0
    assert upsert.apply_batches(spark, store, batches, buckets=4).count() == 4
    with pytest.raises(ValueError, match="4 buckets"):
        upsert.apply_batches(spark, store, batches, buckets=8)


def test_changed_batch_list_is_refused(spark, tmp_path):
    store = str(tmp_path / "store")
    batches = _batches(spark)
    upsert.apply_batches(spark, store, batches[:1], buckets=4)
    try:
        upsert.apply_batches(spark, store, [("other", batches[0][1])], buckets=4)
    except ValueError:
        pass
    else:
        raise AssertionError("a changed batch list was accepted")


def test_only_touched_buckets_are_written(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = [unit(c, 1, LOAD_TS=T0) for c in range(1, 200)]
    upsert.apply_batches(spark, store, [("all", rows_df(spark, "units", rows))], buckets=16)
    one = rows_df(spark, "units", [unit(7, 1, LOAD_TS=T0 + DAY)])
    touched = upsert.touched_buckets(one, 16)
    assert len(touched) == 1
    old = upsert.latest_commit(spark, store).folders
    upsert.apply_batches(spark, store, [("all", rows_df(spark, "units", rows)), ("one", one)], buckets=16)
    new = upsert.latest_commit(spark, store).folders
    assert [b for b in new if new[b] != old[b]] == touched


def test_stored_rows_are_written_again_only_when_a_bucket_has_many_folders(spark, tmp_path):
    store = str(tmp_path / "store")
    # Made-up batches that all load at one time: of equal times the last batch counts.
    batches = [(f"b{n}", rows_df(spark, "units", [unit(1, 1, LOAD_TS=T0, DEATH_CNT=9 - n), unit(2, n, LOAD_TS=T0)]))
               for n in range(upsert.MOST_FOLDERS + 1)]
    folders = []
    for n in range(1, len(batches) + 1):
        state = _state(upsert.apply_batches(spark, store, batches[:n], buckets=1))
        assert state[1, 1][0] == 10 - n and len(state) == n + 1
        folders.append(upsert.latest_commit(spark, store).folders[0])
    assert all(after[:-1] == before for before, after in zip(folders[:-2], folders[1:-1]))
    assert len(folders[-2]) == upsert.MOST_FOLDERS and len(folders[-1]) == 1


def test_readers_sort_stored_rows_once(spark, tmp_path):
    store = str(tmp_path / "store")
    stored = upsert.apply_batches(spark, store, _batches(spark), buckets=1)
    assert stored._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
