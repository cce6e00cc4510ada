"""Streaming concrete parsing: each new file's lines parsed or quarantined once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelab.io import new_work_dir
from featurelab.sources import concrete as src
from featurelab.streaming import common

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


def parse_lines_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str, **kw):
    stream = common.file_stream(spark, source, LINE_SCHEMA, max_files_per_trigger=kw.get("max_files_per_trigger"), file_glob=kw.get("file_glob"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        marked = src.with_parsed(batch).persist()
        try:
            common.write_batch(marked.filter(F.col("_reason").isNull()).select("line_id", *src.COLUMNS), f"{out_dir}/parsed", batch_id)
            common.write_batch(
                marked.filter(F.col("_reason").isNotNull()).select("line_id", "file_name", F.col("_reason").alias("reason")),
                f"{out_dir}/rejects",
                batch_id,
            )
        finally:
            marked.unpersist()

    return common.start(stream, per_batch, checkpoint, available_now=kw.get("available_now", True))


def parsed_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return common.read_log(spark, f"{out_dir}/parsed").select("line_id", *src.COLUMNS)


def rejects_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return common.read_log(spark, f"{out_dir}/rejects").select("line_id", "file_name", "reason")


def concrete_stream_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "concrete-stream")
    source = common.table_source(tables_dir, "concrete_lines")
    common.run(parse_lines_stream(spark, source, f"{work}/out", f"{work}/checkpoint"))
    return parsed_table(spark, f"{work}/out")
