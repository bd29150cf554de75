import pytest
from pyspark.errors import StreamingQueryException

from roadlens.plans import upsert
from roadlens.schema import struct_type
from roadlens.streaming import units as streams
from tests.builders import rows_df, unit


def test_a_new_checkpoint_never_loses_rows(spark, tmp_path):
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")

    def run(crash, checkpoint):
        rows_df(spark, "units", [unit(crash, 1)]).coalesce(1).write.mode("append").parquet(landing)
        arrivals = spark.readStream.schema(struct_type("units")).parquet(landing)
        streams.start_upsert(arrivals, store, str(tmp_path / checkpoint)).awaitTermination()
        return upsert.read_store(spark, store).count()

    assert run(1, "first") == 1
    assert run(2, "first") == 2
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run(3, "second")
    assert run(4, "first") == 4


def test_a_micro_batch_leaves_stored_rows_where_they_are(spark, tmp_path):
    store, folders = str(tmp_path / "store"), []
    for number in range(2):
        upsert.apply_numbered(store, number, rows_df(spark, "units", [unit(1, 1, DEATH_CNT=number)]))
        folders += upsert.latest_commit(spark, store).folders.values()
    assert folders[1][0] == folders[0][0] and len(folders[1]) == 2
    assert [r.DEATH_CNT for r in upsert.read_store(spark, store).collect()] == [1]
