"""Trie of the shared beginnings of conversations, built by halving heights.

Every node is a sequence of first turns, named by the smallest conversation that
begins with it and by its depth. A trie of height 2h is cut at depth h: the prefixes
that end there get their names, which splits it into an upper trie and one lower trie
below each cut prefix. All tries of one height are cut in the same join, so a table
whose longest conversation has D turns takes about log2(D) steps, however the turns
are spread over conversations. Subtree totals are found inside the smallest tries
first and are then grafted upwards: what lies below a cut prefix is added to all
nodes above it in its upper trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.io import materialize
from featurelab.operators.ordered import row_index

NODE = ["node", "depth"]
RESULT = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved_tokens bigint, ends_sha256 string"
)


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """The turns of each conversation counted from 1, with a digest in place of their text.

    ``conversations`` holds ``conv_id``, ``turn``, ``role`` and ``text``. Turns stand in
    the order of ``turn`` (NULL first), ties in that of role and text; repeated rows are
    repeated turns, NULL roles and texts are empty, rows without ``conv_id`` are left
    out. Returns ``conv_id``, ``depth``, ``content`` (equal for the same role and text
    only) and ``chars``, the text's length.
    """
    rows = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    placed = row_index(rows, ["turn", "role", "text"], ["conv_id"])
    return placed.select(
        "conv_id",
        (F.col("z") + 1).alias("depth"),
        F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)).alias("content"),
        F.length("text").cast("long").alias("chars"),
    )


def _union(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def _segments(turns: DataFrame, height: int) -> dict[int, DataFrame]:
    """Digests of 1, 2, 4, ... consecutive turns, each made of two of half the length."""
    found = {1: turns.select("conv_id", (F.col("depth") - 1).alias("part"), F.col("content").alias("digest"))}
    size = 1
    while 2 * size <= height:
        second = F.col("part") % 2 == 1
        pairs = found[size].groupBy("conv_id", F.floor(F.col("part") / 2).alias("part")).agg(
            F.max(F.when(~second, F.col("digest"))).alias("first"), F.max(F.when(second, F.col("digest"))).alias("second")
        )
        joined = pairs.where("first IS NOT NULL AND second IS NOT NULL").select(
            "conv_id", "part", F.unhex(F.sha2(F.concat("first", "second"), 256)).alias("digest")
        )
        size *= 2
        found[size] = materialize(joined, "segments")
    return found


def _name_prefixes(turns: DataFrame, conversations: DataFrame, height: int, root: int) -> DataFrame:
    """(``conv_id``, ``depth``, ``node``) of every prefix of every conversation, depth 0 included."""
    names = [conversations.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(root).alias("node"))]
    segments = _segments(turns, height)
    for size in sorted(segments, reverse=True):
        # Tries of height 2 * size start at these depths, all of which have their names.
        tops = _union(names).where(F.col("depth") % (2 * size) == 0).withColumnRenamed("node", "top")
        upper = (
            segments[size].where(F.col("part") % 2 == 0)
            .select("conv_id", (F.col("part") * size).alias("depth"), "digest")
            .join(tops, ["conv_id", "depth"])
        )
        # Written first, so that Spark can split a prefix that very many conversations share.
        cut = materialize(upper.groupBy("top", "depth", "digest").agg(F.min("conv_id").alias("node")), "cut-prefixes")
        named = upper.join(cut, ["top", "depth", "digest"])
        names.append(materialize(named.select("conv_id", (F.col("depth") + size).alias("depth"), "node"), "prefix-names"))
    return _union(names)


def _digest_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest per node over its id lists, which arrive in order; only the current node is open."""
    current, digest = None, None
    for batch in batches:
        done = []
        for node, depth, ids in zip(batch["node"], batch["depth"], batch["ids"]):
            if (node, depth) == current:
                digest.update(b"," + ids.encode())
                continue
            if current:
                done.append((*current, digest.hexdigest()))
            current, digest = (node, depth), hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
    if current:
        yield pd.DataFrame([(*current, digest.hexdigest())], columns=[*NODE, "ends_sha256"])


def _ends(paths: DataFrame) -> DataFrame:
    """Per node, the digest of the ascending ids of the conversations that end there."""
    # Ids are distinct, so a list holds 4,096 at most.
    lists = (
        paths.where("depth = length")
        .groupBy(*NODE, F.shiftright("conv_id", 12).alias("part"))
        .agg(F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")).alias("ids"))
    )
    in_order = lists.repartition(*NODE).sortWithinPartitions(*NODE, "part")
    return in_order.mapInPandas(_digest_in_order, "node bigint, depth bigint, ends_sha256 string")


def _graft(nodes: DataFrame, paths: DataFrame, height: int) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over the subtree of every node."""
    sums = [F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")]
    totals = [nodes.select(*NODE, "leaves", "saved")]
    size = 1
    while size <= height:
        below = _union(totals).where(F.col("depth") % (2 * size) == size).groupBy(*NODE).agg(*sums)
        # The conversation that names a cut prefix also passes through all nodes above it.
        cut_at = (F.floor(F.col("depth") / size) + 1) * size
        above = paths.where((cut_at % (2 * size) == size) & (cut_at <= F.col("length"))).select(
            F.col("conv_id").alias("cut_node"), cut_at.alias("cut_depth"), *NODE
        )
        below = below.withColumnsRenamed({"node": "cut_node", "depth": "cut_depth"})
        grafted = above.join(below, ["cut_node", "cut_depth"]).groupBy(*NODE).agg(*sums)
        totals.append(materialize(grafted, "grafted-totals"))
        size *= 2
    return _union(totals).groupBy(*NODE).agg(*sums)


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one (the root) included.

    ``turns`` has the columns of ``numbered_turns``, with depths from 1 without gaps;
    ``conversations`` lists every ``conv_id``, also of conversations without turns.
    A node is named by ``conv_id``, the smallest conversation that begins with it, and
    ``depth``, its number of turns. Further columns: ``parent_conv_id`` (NULL for the
    root), ``n_convs`` (conversations that begin with it), ``n_children``, ``n_leaves``
    (childless nodes of its subtree), ``saved_tokens`` (characters that need not be
    processed again when each node of the subtree is processed once) and
    ``ends_sha256`` (digest of the ids of the conversations that end there, ascending
    and comma-joined). Without conversations there are no nodes.
    """
    conversations = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
    turns = materialize(turns.select("conv_id", "depth", "content", "chars"), "turns")
    lengths = conversations.join(turns.groupBy("conv_id").agg(F.max("depth").alias("length")), "conv_id", "left")
    lengths = materialize(lengths.na.fill(0, ["length"]), "conversation-lengths")
    root, height = lengths.agg(F.min("conv_id"), F.max("length")).first()
    if root is None:
        return turns.sparkSession.createDataFrame([], RESULT)
    names = _name_prefixes(turns, lengths, height, root)
    paths = materialize(
        names.join(lengths, "conv_id").join(turns.select("conv_id", "depth", "chars"), ["conv_id", "depth"], "left"),
        "paths",
    )
    parents = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    members = paths.groupBy(*NODE).agg(
        F.count("*").alias("n_convs"), F.max(F.coalesce("chars", F.lit(0))).alias("chars")
    )
    named = members.join(parents.withColumnRenamed("conv_id", "node"), NODE, "left")
    named = materialize(named, "nodes")
    children = named.where("depth > 0").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth"))
    nodes = named.join(children.agg(F.count("*").alias("n_children")), NODE, "left").na.fill(0, ["n_children"])
    nodes = materialize(
        nodes.withColumns(
            {
                "leaves": (F.col("n_children") == 0).cast("long"),
                "saved": (F.col("n_convs") - 1) * F.col("chars"),
            }
        ),
        "nodes",
    )
    totals = _graft(nodes, paths, height)
    return (
        nodes.drop("leaves", "saved")
        .join(totals, NODE)
        .join(_ends(paths), NODE, "left")
        .select(
            F.col("node").alias("conv_id"),
            "depth",
            F.col("parent").alias("parent_conv_id"),
            "n_convs",
            "n_children",
            F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
