"""Benchmark decontamination by winnowing.

Of every window of ten words, the smallest of its five-word hashes is kept as the
window's fingerprint. A document and a benchmark item that share ten words in a row
therefore share a fingerprint, wherever the passage stands. Fingerprints are joined
first; only documents with a hit are then compared word by word, which extends each
hit to the exact windows and drops chance matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.io import materialize
from featurelab.llm.common import free_name, let, lower_ascii, row_key

WINDOW = 10
RUN = 5
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-cased words: runs of letters, digits and non-ASCII characters; NULL has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), _NOT_WORD), "")


def _starts(size: Column, length: int) -> Column:
    """0-based starts of all windows of ``length`` words; an empty array if there is none."""
    return F.when(size >= length, F.sequence(F.lit(0), F.greatest(size - length, F.lit(0)))).otherwise(
        F.array().cast("array<int>")
    )


def fingerprints(words: Column, length: int = WINDOW, run: int = RUN) -> Column:
    """For each window of ``length`` words, in order, the least hash of its runs of ``run`` words."""
    run = min(run, length)

    def of_runs(hashes: Column) -> Column:
        return F.transform(
            _starts(F.size(hashes), run), lambda i: F.xxhash64(F.lit(length), *[F.get(hashes, i + k) for k in range(run)])
        )

    def least(runs: Column) -> Column:
        if length == run:
            return runs
        spread = length - run + 1
        return F.transform(_starts(F.size(runs), spread), lambda i: F.least(*[F.get(runs, i + k) for k in range(spread)]))

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: let(of_runs(hashes), least))


def windows(words: Column, length: int) -> Column:
    """The text of each window of ``length`` words, in order."""
    return let(words, lambda w: F.transform(_starts(F.size(w), length), lambda i: F.concat_ws(" ", F.slice(w, i + 1, length))))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the benchmark passages found in each text.

    Added columns: ``n_words``; ``n_hit``, the words inside an occurrence of a
    benchmark window; ``hit_items``, the sorted distinct ids (as text) of the items
    with such a window. An item's windows are its runs of ten words, or all its
    words if it has fewer; items without words have none. A NULL text has no words,
    repeated rows get equal results, and items with a NULL id count as hits without
    being listed. Columns of ``docs`` with the names of the added ones are replaced. The fingerprint and window tables of the benchmark are broadcast
    only when Spark finds them below its broadcast threshold, and shuffled otherwise.
    """
    added = ["n_words", "n_hit", "hit_items"]
    docs = docs.drop(*added).withColumn("n_words", F.size(words_of(F.col("text"))))
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("w")).where(
        F.size("w") > 0
    )
    size = F.least(F.size("w"), F.lit(WINDOW))
    # At most ten different window lengths can occur.
    lengths = sorted(r.n for r in items.select(size.alias("n")).distinct().collect())
    by_length = [(n, items.where(size == n)) for n in lengths]
    if not by_length:
        return docs.withColumns({"n_hit": F.lit(0), "hit_items": F.array().cast("array<string>")})

    # Both tables are written first, so that Spark can split a mark or passage that very many texts share.
    marks = _union([i.select(F.explode(fingerprints(F.col("w"), n)).alias("mark")) for n, i in by_length]).distinct()
    marks = materialize(marks, "benchmark-marks")
    passages = (
        _union([i.select("item", F.explode(windows(F.col("w"), n)).alias("passage")) for n, i in by_length])
        .groupBy("passage")
        .agg(F.collect_set("item").alias("items"))
    )
    passages = materialize(passages, "benchmark-passages")

    texts = docs.select(row_key().alias("_row"), "text")
    found = (
        texts.select("_row", words_of(F.col("text")).alias("w"))
        .select(
            "_row",
            F.explode(F.array_distinct(F.concat(*[fingerprints(F.col("w"), n) for n in lengths]))).alias("mark"),
        )
        .join(marks, "mark", "left_semi")
        .select("_row")
        .distinct()
    )
    suspects = texts.join(found, "_row").select("_row", words_of(F.col("text")).alias("w"))

    def all_windows(n: int) -> Column:
        """(start, length, mark, passage) of every window of ``n`` words."""
        return let(
            F.arrays_zip(fingerprints(F.col("w"), n).alias("mark"), windows(F.col("w"), n).alias("passage")),
            lambda all_: F.transform(
                all_,
                lambda x, i: F.struct(i.alias("start"), F.lit(n).alias("length"), x["mark"].alias("mark"), x["passage"].alias("passage")),
            ),
        )

    hits = (
        suspects.select("_row", F.inline(F.concat(*[all_windows(n) for n in lengths])))
        .join(marks, "mark", "left_semi")
        .join(passages, "passage")
        .groupBy("_row")
        .agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("items").alias("items"))
        .select(
            "_row",
            F.size(
                F.array_distinct(
                    F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
                )
            ).alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten("items"))).alias("hit_items"),
        )
    )
    row = free_name(docs, "_row")
    return (
        docs.withColumn(row, row_key())
        .join(hits.withColumnRenamed("_row", row), row, "left")
        .drop(row)
        .withColumns(
            {
                "n_hit": F.coalesce("n_hit", F.lit(0)),
                "hit_items": F.coalesce("hit_items", F.array().cast("array<string>")),
            }
        )
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    first, *rest = parts
    for part in rest:
        first = first.unionByName(part)
    return first
