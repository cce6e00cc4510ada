"""Streaming digit scoring with a network fitted before the stream starts.

Streaming de-duplication on image_id skips images seen before (the ids live
in the checkpointed state store); complete images are scored by the fixed
model and appended per batch, incomplete ones go to the quarantine.
"""

from __future__ import annotations

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import DataFrame, SparkSession

from featurelab.io import new_work_dir
from featurelab.plans import digits as plans
from featurelab.sources import digits as src
from featurelab.streaming import common


def score_stream(spark: SparkSession, model, source: str, out_dir: str, checkpoint: str, **kw):
    """Start scoring with ``model``: a fitted network, or the folder where one was saved.

    Without a model, incomplete images are set aside and none is scored.
    """
    if isinstance(model, str):
        model = MultilayerPerceptronClassificationModel.load(model)
    stream = common.file_stream(spark, source, src.DIGIT_SCHEMA, max_files_per_trigger=kw.get("max_files_per_trigger"), file_glob=kw.get("file_glob"))
    fresh = stream.dropDuplicates([src.ID])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if model is not None:
            common.write_batch(plans.score(model, batch), f"{out_dir}/scores", batch_id)
        common.write_batch(src.incomplete(batch), f"{out_dir}/quarantine", batch_id)

    return common.start(fresh, per_batch, checkpoint, available_now=kw.get("available_now", True))


def scores_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return common.read_log(spark, f"{out_dir}/scores").select(src.ID, src.LABEL, "probability", "prediction")


def digit_stream_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = plans.fit_network(spark, tables_dir)
    work = new_work_dir(spark, "digit-stream-scoring")
    source = common.table_source(tables_dir, "digits_test")
    common.run(score_stream(spark, model, source, f"{work}/out", f"{work}/checkpoint"))
    return scores_table(spark, f"{work}/out")


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return common.read_log(spark, f"{out_dir}/quarantine").select(src.ID, src.LABEL, "missing")


def digit_stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incomplete images that the scoring stream sets aside, with the columns they lack."""
    work = new_work_dir(spark, "digit-stream-quarantine")
    source = common.table_source(tables_dir, "digits_test")
    common.run(score_stream(spark, None, source, f"{work}/out", f"{work}/checkpoint"))
    return quarantine_table(spark, f"{work}/out")
