"""Helpers shared by the corpus operators."""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Characters that texts above the usual length may add to each class of a sample.
_LONG_CHARS = 20_000_000


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Higher-order functions re-evaluate an outer expression for every element;
    binding it to a lambda variable keeps array expressions linear.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Python workers get at most ``size`` of text at once in what runs inside the block.

    For steps that are executed there and then; the session's own setting is put back.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def row_key() -> Column:
    """Text that is equal for rows with the same ``doc_id`` and ``text`` only, and never NULL."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string"))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the evaluation part of its id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def _known_labels(labels: DataFrame, label: str, usable: Column) -> DataFrame:
    """One label per document; a document with contradicting labels counts as positive."""
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & usable)
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("_label"))
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: tuple[int, int], max_chars: int
) -> list[tuple[str, int]]:
    """Up to ``per_class[0]`` negative and ``per_class[1]`` positive texts, the same for every run.

    ``usable`` is a condition on ``doc_id`` that keeps evaluation rows out. Ids are
    picked in the order of their hash among the labelled documents that have a text,
    before any text is read. Texts over ``max_chars`` characters fill the places that
    the others leave, shortest first, up to a fixed number of characters, so the
    sample that reaches the driver has a fixed bound.
    """
    lengths = (
        docs.where(F.col("text").isNotNull())
        .select("doc_id", F.length("text").alias("_chars"))
        .join(_known_labels(labels, label, usable), "doc_id")
        .groupBy("doc_id", "_label")
        .agg(F.greatest(F.min("_chars"), F.lit(max_chars)).alias("_chars"))
    )
    first = [
        lengths.where(F.col("_label") == value).orderBy("_chars", F.xxhash64("doc_id"), "doc_id").limit(per_class[value])
        for value in (0, 1)
    ]
    picked, room = [], [_LONG_CHARS, _LONG_CHARS]
    for row in sorted(first[0].unionByName(first[1]).collect(), key=lambda r: r["_chars"]):
        if row["_chars"] > max_chars:
            room[row["_label"]] -= row["_chars"]
        if room[row["_label"]] >= 0:
            picked.append(row)
    if not picked:
        return []
    chosen = docs.sparkSession.createDataFrame(picked, lengths.schema)
    found = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .where(F.length("text") <= F.col("_chars"))
        .groupBy("doc_id", "_label")
        .agg(F.min("text").alias("text"))
    )
    return [(r["text"], r["_label"]) for r in found.orderBy("_label", F.xxhash64("doc_id"), "doc_id").collect()]


def warn_without_model(labels: DataFrame, label: str, usable: Column) -> None:
    """Warn that every document passes although labels of both classes exist."""
    if _known_labels(labels, label, usable).select("_label").distinct().count() > 1:
        warnings.warn(f"every document passes: too few texts with a {label} label of either class to fit a model", stacklevel=3)
