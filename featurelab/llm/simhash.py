"""Near-duplicate groups from SimHash fingerprints by ball hashing.

Two fingerprints within the radius meet half-way: each emits all variants that
differ from it in up to half the radius, and both emit the one between them. An odd
radius leaves one bit over. For it the fingerprint is cut into blocks and each block
is blanked in turn; one blanked block holds a differing bit, and the rest meets as
before. Fingerprints that share a variant are compared bit by bit, and what links
them is reduced to a tree per shared variant, so large groups of near copies never
turn into all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.io import materialize
from featurelab.llm.common import free_name, let, lower_ascii, row_key, small_batches
from featurelab.llm.components import connected_components

_WHITE = r"[\x20\x09-\x0D]+"
BLOCKS = 3


def shingle_hashes(text: Column, shingle: int) -> Column:
    """XXH64 (seed 42) of every run of ``shingle`` words; of all words if there are fewer; none for no words."""
    words = F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), _WHITE), "")

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - shingle, F.lit(0)))
        run = lambda i: F.concat_ws(" ", *[F.get(w, i + k) for k in range(shingle)])
        return F.when(F.size(w) > 0, F.transform(starts, lambda i: F.xxhash64(run(i)))).otherwise(
            F.array().cast("array<bigint>")
        )

    return let(words, hashes)


def majority_bits(hashes: np.ndarray) -> int:
    """The signed 64-bit number whose bits are set in over half of ``hashes``; 0 for none."""
    counts = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 16):
        rows = np.ascontiguousarray(hashes[k : k + (1 << 16)], dtype="<i8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, arrays of hashes, by their fingerprints."""
    for batch in batches:
        *kept, lists = batch.columns
        ends, hashes = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
        prints = [majority_bits(hashes[a:b]) for a, b in zip(ends, ends[1:])]
        yield pa.record_batch([*kept, pa.array(prints, pa.int64())], names=["doc_id", "row", "simhash"])


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def variant_masks(radius: int, blocks: int = BLOCKS) -> list[tuple[int, int]]:
    """(kept bits, changed bits) of every variant that a fingerprint emits.

    A variant is ``fingerprint & kept ^ changed``. Blanked blocks carry their own
    number, which keeps the variants of different blocks mostly apart.
    """
    edges = [64 * k // blocks for k in range(blocks + 1)]
    areas = [range(a, b) for a, b in zip(edges, edges[1:])] if radius % 2 else [range(0)]
    masks = []
    for number, area in enumerate(areas):
        blank = sum(1 << bit for bit in area)
        tag = number << area.start if blank else 0
        rest = [bit for bit in range(64) if bit not in area]
        for size in range(radius // 2 + 1):
            for bits in combinations(rest, size):
                masks.append((_signed(~blank & (2**64 - 1)), _signed(sum(1 << bit for bit in bits) | tag)))
    return masks


def spanning_links(members: np.ndarray, radius: int) -> list[tuple[int, np.ndarray]]:
    """Links that connect what is within ``radius`` bits of each other, one fewer than members at most."""
    links, rest = [], np.unique(members)
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            node = queue.pop()
            near = np.bitwise_count((rest ^ node).view(np.uint64)) <= radius
            if near.any():
                links.append((node, rest[near]))
                queue.extend(rest[near])
                rest = rest[~near]
    return links


def _links_of_buckets(radius: int):
    """Verify the fingerprints of each variant; rows arrive sorted by variant."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def verified(variant: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, variant[1:] != variant[:-1]])
            sizes = np.diff(np.r_[starts, len(variant)])
            two = starts[sizes == 2]
            close = two[np.bitwise_count((prints[two] ^ prints[two + 1]).view(np.uint64)) <= radius]
            a, b = [prints[close]], [prints[close + 1]]
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                for node, near in spanning_links(prints[start : start + size], radius):
                    a.append(np.full(len(near), node))
                    b.append(near)
            found = np.unique(np.sort(np.c_[np.concatenate(a), np.concatenate(b)], axis=1), axis=0)
            return pa.record_batch([pa.array(found[:, 1]), pa.array(found[:, 0])], names=["a", "b"])

        open_variant, open_prints = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            variant = np.concatenate([open_variant, batch.column(0).to_numpy()])
            prints = np.concatenate([open_prints, batch.column(1).to_numpy()])
            if not len(variant):
                continue
            # The last variant may go on in the next batch.
            last = np.searchsorted(variant, variant[-1])
            if last:
                yield verified(variant[:last], prints[:last])
            open_variant, open_prints = variant[last:], prints[last:]
        if len(open_variant):
            yield verified(open_variant, open_prints)

    return links


def similar_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``simhash`` values within ``radius`` bits."""
    masks = F.array(*[F.struct(F.lit(keep).alias("keep"), F.lit(change).alias("change")) for keep, change in variant_masks(radius)])
    variant = lambda m: F.col("simhash").bitwiseAND(m["keep"]).bitwiseXOR(m["change"])
    emitted = prints.select(F.explode(F.transform(masks, variant)).alias("variant"), "simhash")
    return (
        emitted.repartition("variant")
        .sortWithinPartitions("variant")
        .mapInArrow(_links_of_buckets(radius), "a bigint, b bigint")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint and group of every row: ``doc_id``, ``row``, ``simhash``, ``cluster``, ``component_id``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links, and
    ``cluster`` names the group even where all its ids are NULL. ``row`` is
    ``common.row_key``. NULL and empty texts have the fingerprint 0; repeated rows
    fall in the same group. Copies share one fingerprint, so the search handles
    each distinct one once, however many documents have it.
    """
    spark = docs.sparkSession
    hashed = docs.select("doc_id", row_key().alias("row"), shingle_hashes(F.col("text"), shingle).alias("hashes"))
    schema = f"doc_id {hashed.schema['doc_id'].dataType.simpleString()}, row string, simhash bigint"
    with small_batches(docs.sparkSession):
        rows = materialize(hashed.mapInArrow(_fingerprints, schema), "simhash")
    prints = materialize(rows.groupBy("simhash").agg(F.min("doc_id").alias("least")), "fingerprints")
    roots = connected_components(similar_fingerprints(prints.select("simhash"), radius))
    grouped = materialize(
        prints.join(roots, prints["simhash"] == roots["node"], "left").select(
            "simhash", "least", F.coalesce("root", "simhash").alias("cluster")
        ),
        "clusters",
    )
    least = materialize(grouped.groupBy("cluster").agg(F.min("least").alias("component_id")), "components")
    members = materialize(grouped.join(least, "cluster").select("simhash", "cluster", "component_id"), "members")
    return rows.join(members, "simhash").select("doc_id", "row", "simhash", "cluster", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` without near duplicates: of each group, the row with the smallest ``doc_id`` stays.

    Of several rows with that id, one stays. A NULL id loses against any other.
    """
    groups = near_duplicates(docs, shingle, radius)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = groups.groupBy("cluster").agg(F.min(order).alias("first")).select(F.col("first.row").alias("_row"))
    row = free_name(docs, "_row")
    kept = kept.withColumnRenamed("_row", row)
    return docs.withColumn(row, row_key()).join(kept, row, "left_semi").dropDuplicates([row]).drop(row)
