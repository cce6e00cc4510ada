"""Where intermediate tables go: the shared checkpoint folder, never a guessed local one on a cluster."""

import pytest

from featurelab import io


class FakeContext:
    def __init__(self, master, checkpoint_dir=None):
        self.master = master
        self._dir = checkpoint_dir

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self._dir = path


class FakeConf:
    def __init__(self, values):
        self._values = values

    def get(self, key, default=None):
        return self._values.get(key, default)


class FakeSession:
    def __init__(self, master, conf=None, checkpoint_dir=None):
        self.sparkContext = FakeContext(master, checkpoint_dir)
        self.conf = FakeConf(conf or {})


def test_cluster_without_checkpoint_dir_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        io.shared_dir(FakeSession("spark://cluster:7077"))


def test_cluster_uses_the_configured_folder():
    session = FakeSession("yarn", conf={"spark.checkpoint.dir": "hdfs:///shared/checkpoints"})
    assert io.shared_dir(session) == "hdfs:///shared/checkpoints"
    assert io.new_work_dir(session, "clean-ticks").startswith("hdfs:///shared/checkpoints/clean-ticks-")


def test_existing_checkpoint_dir_wins():
    session = FakeSession("yarn", checkpoint_dir="s3a://bucket/ckpt")
    assert io.shared_dir(session) == "s3a://bucket/ckpt"


def test_local_master_gets_a_fresh_folder():
    a = io.shared_dir(FakeSession("local[2]"))
    b = io.shared_dir(FakeSession("local[2]"))
    assert a != b and "featurelab-" in a


def test_drop_materialized_removes_only_its_own_copies(spark, scratch, monkeypatch):
    import os

    # Track only this test's copies, so copies other tests still read survive.
    monkeypatch.setattr(io, "_MATERIALIZED", [])
    kept = os.path.join(scratch, "kept")
    spark.range(3).write.parquet(kept)
    copy = io.materialize(spark.range(5), "small-copy")
    assert copy.count() == 5
    path = io._MATERIALIZED[-1][1]
    local = path.replace("file:", "", 1)
    assert os.path.exists(local)
    assert io.drop_materialized(spark) >= 1
    assert not os.path.exists(local)
    assert os.path.exists(kept)
    assert io.drop_materialized(spark) == 0


def test_partitioned_writes_gather_each_partition_in_few_files(spark, scratch):
    rows = spark.range(4000).selectExpr("id", "id % 3 AS part").repartition(16)
    for write in (io.write_table, io.write_replacing_partitions):
        path = f"{scratch}/{write.__name__}"
        write(rows, path, ["part"])
        table = spark.read.parquet(path)
        assert table.count() == 4000
        assert len(table.inputFiles()) == 3
