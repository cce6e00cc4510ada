"""Table locations, scratch space and idempotent writes."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Location of one Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def table_stamp(spark: SparkSession, tables_dir: str, name: str) -> tuple:
    """A value that changes when files of a Parquet table are added, removed or rewritten."""
    parts = [F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]
    files = read_table(spark, tables_dir, name).select(F.xxhash64(*parts).cast("decimal(38,0)").alias("h")).distinct()
    return tuple(files.agg(F.count("h"), F.sum("h")).first())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only a session on a ``local``
    master, where every task runs on this machine, may go without one: it gets
    a fresh folder under the system temp directory. On a cluster a machine-local
    folder would be invisible to other executors and lost with this host, so a
    missing setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder every executor can reach "
                "(for example on HDFS or object storage) for checkpoints and intermediate tables"
            )
        import tempfile

        configured = tempfile.mkdtemp(prefix="featurelab-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique location under the shared folder for one run's files."""
    return f"{shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def _gathered(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Rows of one partition side by side, so that not every task writes a file into each.

    Adaptive execution splits a partition that is too large for one task.
    """
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def write_replacing_partitions(
    df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet", covered: DataFrame | None = None
) -> None:
    """Write ``df`` so that a rerun replaces exactly the partitions it produces.

    Dynamic partition overwrite keeps partitions the new data does not touch,
    and a whole partition is replaced at once, so a rerun after a failure
    leaves no duplicate rows. ``covered`` holds the partition values the run is
    responsible for: one of them for which ``df`` has no rows becomes empty.
    """
    before = [] if covered is None else _partition_files(df, path, partition_cols, fmt, covered)
    (
        _gathered(df, partition_cols).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )
    files, _ = _file_system(df.sparkSession, path)
    for file in before:
        # Where ``df`` had rows, the old files are gone.
        if files.exists(file):
            nothing = df.drop(*partition_cols).limit(0)
            nothing.write.mode("overwrite").format(fmt).save(file.getParent().toString())


def _partition_files(df: DataFrame, path: str, partition_cols: list[str], fmt: str, covered: DataFrame) -> list:
    """One file of each partition at ``path`` that ``covered`` names, as Hadoop paths."""
    spark = df.sparkSession
    files, make = _file_system(spark, path)
    if not files.exists(make(path)):
        return []
    old = spark.read.schema(df.schema).format(fmt).load(path)
    named = old.select(*partition_cols, F.col("_metadata.file_path").alias("_file"))
    found = named.join(covered.select(*partition_cols).distinct(), partition_cols, "left_semi")
    rows = found.groupBy(*partition_cols).agg(F.min("_file").alias("file")).collect()
    uri = spark.sparkContext._jvm.java.net.URI
    return [make(uri(row["file"])) for row in rows]


def write_table(df: DataFrame, path: str, partition_cols: list[str] | None = None, fmt: str = "parquet") -> None:
    """Write ``df`` replacing whatever was at ``path``."""
    writer = _gathered(df, partition_cols or []).write.mode("overwrite").format(fmt)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.save(path)


def _file_system(spark: SparkSession, path: str):
    """Hadoop file system of ``path`` and a function from text to its path objects."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def read_current_table(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table that ``swap_table`` keeps at ``path``; None only if there has never been one.

    A table that may be without rows needs its ``schema``, as it may hold no file.
    A run that stopped between the two renames of a swap left the table under its
    ``-replaced-`` name, where it is found. Any failed read is an error.
    """
    files, make = _file_system(spark, path)
    reader = spark.read if schema is None else spark.read.schema(schema)
    if files.exists(make(path)):
        return reader.parquet(path)
    replaced = files.globStatus(make(f"{path}-replaced-*")) or []
    if not len(replaced):
        return None
    latest = max(replaced, key=lambda s: s.getPath().getName())
    return reader.parquet(latest.getPath().toString())


def swap_table(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace the table at ``path`` only once ``df`` is written completely.

    ``df`` may read the old table. That one stays beside the new one as
    ``<path>-replaced-<time>``, for the operator of the job to remove.
    """
    files, make = _file_system(df.sparkSession, path)
    stamp = f"{time.time_ns():020d}"
    write_table(df, f"{path}-new-{stamp}", partition_cols)
    if files.exists(make(path)) and not files.rename(make(path), make(f"{path}-replaced-{stamp}")):
        raise OSError(f"cannot rename {path}")
    if not files.rename(make(f"{path}-new-{stamp}"), make(path)):
        raise OSError(f"cannot rename the new table to {path}")


# Intermediate tables written by ``materialize``: (application id, location).
_MATERIALIZED: list[tuple[str, str]] = []


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Used where a plan would otherwise compute the same expensive input in
    several branches (Spark shares no sub-plan between branches unless their
    shuffles are identical): the input is computed once, its lineage is cut,
    and every branch scans a compact columnar copy that survives executor loss.
    The copy stays until ``drop_materialized`` removes it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    _MATERIALIZED.append((spark.sparkContext.applicationId, path))
    return spark.read.parquet(path)


def drop_materialized(spark: SparkSession) -> int:
    """Delete the intermediate tables this application wrote with ``materialize``.

    Call it once the results that read them are written: DataFrames built on
    them cannot be evaluated afterwards. Only folders created by this
    application are touched; streaming checkpoints and outputs are not. Returns
    the number of folders removed.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    jvm = sc._jvm
    hadoop_conf = sc._jsc.hadoopConfiguration()
    removed = 0
    for entry in [e for e in _MATERIALIZED if e[0] == app]:
        path = jvm.org.apache.hadoop.fs.Path(entry[1])
        path.getFileSystem(hadoop_conf).delete(path, True)
        _MATERIALIZED.remove(entry)
        removed += 1
    return removed
