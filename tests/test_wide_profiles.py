"""Profiles of the 786-column digit table against pandas on the same rows."""

import math

import numpy as np
import pandas as pd
import pytest

from featurelab.operators import profiling


@pytest.fixture(scope="module")
def frame(spark, data_root):
    tables = f"{data_root}/sf0.01"
    pdf = pd.read_parquet(f"{tables}/digits_train.parquet").drop_duplicates("image_id")
    return tables, pdf


def test_correlations_do_not_depend_on_the_rows_summed_at_once(spark, monkeypatch):
    values = spark.range(50).selectExpr("double(id) a", "double(id * id % 17) b", "IF(id % 5 = 0, NULL, double(id % 7)) c").coalesce(1)
    found = []
    for at_once in (500_000, 9):
        monkeypatch.setattr(profiling, "SCAN_VALUES", at_once)
        found.append(sorted(tuple(r) for r in profiling.correlation_matrix(values, ["a", "b", "c"]).collect()))
    assert [r[:2] for r in found[0]] == [r[:2] for r in found[1]] and len(found[0]) == 9
    assert [r[2] for r in found[0]] == pytest.approx([r[2] for r in found[1]])
