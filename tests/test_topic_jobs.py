"""Topic copies and topic loads that stop half-way and start again.

Records, offsets and corrupted bytes are made up for the tests.
"""

import pytest

from jsonloom import session
from jsonloom.operators import offsets
from jsonloom.plans import topic_copy

RECORDS = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def records(spark, rows):
    return spark.createDataFrame([(None, v, "t", p, o, None, 0) for p, o, v in rows], RECORDS).coalesce(1)


@pytest.mark.parametrize("step", ["publish", "_write_store"])
def test_stopped_copy_is_repeated_without_loss_or_repeat(spark, workdir, monkeypatch, step):
    source = records(spark, [(o % 2, o, b"%d" % o) for o in range(10)])
    owner = session if step == "publish" else topic_copy

    def copy():
        return topic_copy.copy_topic(spark, source, "t", "out", f"{workdir}/store", max_records=4,
                                     target_path=f"{workdir}/target").copied

    def stop(*args):
        raise KeyboardInterrupt

    assert copy() == 4
    with monkeypatch.context() as m:
        m.setattr(owner, step, stop)
        with pytest.raises(KeyboardInterrupt):
            copy()
    assert [copy(), copy(), copy()] == [4, 2, 0]
    got = sorted(int(r.value) for r in spark.read.parquet(f"{workdir}/target").collect())
    assert got == list(range(10))


def test_copy_from_a_settings_file(spark, workdir, monkeypatch):
    records(spark, [(0, o, b"v") for o in range(5)]).write.parquet(f"{workdir}/source")
    with open(f"{workdir}/copy.properties", "w") as fh:
        fh.write(f"source.topic=t\nsource.path={workdir}/source\ntarget.topic=out\ntarget.path={workdir}/target\n"
                 f"offset.store={workdir}/store\nmax.records=3\n")
    for total in (3, 5):
        assert topic_copy.main([f"{workdir}/copy.properties"]) == 0
        assert spark.read.parquet(f"{workdir}/target").count() == total


def test_lag_counts_records_once_per_interval(spark):
    recs = records(spark, [(0, o, b"") for o in (3, 4, 8, 9)])
    commits = spark.createDataFrame([("a", "t", 0, 5, None), ("b", "t", 0, 1, None), ("c", "t", 0, 10, None), ("d", "u", 0, 4, None)],
                                    "group_id string, topic string, partition int, committed_offset long, committed_at timestamp")
    got = {r.group_id: (r.has_commit, r.position, r.lag, r.pending) for r in offsets.consumer_lag(recs, commits).collect()}
    assert got == {"a": (True, 5, 5, 2), "b": (True, 3, 7, 4), "c": (True, 10, 0, 0), "d": (False, 3, 7, 4)}
