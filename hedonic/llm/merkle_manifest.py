"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Every row is a leaf. The leaves of a source, in the order of their keys, are
hashed in runs of three until one digest remains; the sources' digests are
hashed likewise into the root. A row's proof is the digests beside its way up
to the root.

Leaves are dealt into partitions of bounded size that hold a whole subtree
each. A partition lacks only the nodes beside its subtree's way up. It names
their coordinates, fetches them once, derives all nodes inside the subtree from
its own leaves, and expands them into a proof for every leaf. So proofs are
never shuffled, and a source with most of the rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.llm.tables import saved
from hedonic.storage import read_table

#: Nodes hashed into one, and the levels of the subtree in one partition (6,561 leaves).
RUN, SUBTREE_LEVELS = 3, 8
SUBTREE = RUN**SUBTREE_LEVELS

_PROOFS = "key long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def leaf_digest(*columns: Column) -> Column:
    """The digest of a row: of each column's length in bytes, a colon and its text, or a dash where it is null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def hashed(digests: Iterable[str]) -> str:
    """The digest of some digests, taken as text."""
    return sha256("".join(digests).encode()).hexdigest()


def numbered(rows: DataFrame, group: str, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Number the rows of each group from 0 in an order, without bringing a group together.

    Returns the rows with a place, sorted over all tasks; and for each group and
    part of the places what turns them into positions: shift and the group's width.
    """
    columns = [group, *order]
    placed = rows.repartitionByRange(*columns).sortWithinPartitions(*columns).withColumn("place", F.monotonically_increasing_id())
    placed = saved(placed.withColumn("part", F.shiftright("place", 33)), "numbered-rows")
    parts = placed.groupBy(group, "part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    whole = Window.partitionBy(group)  # a row per task that has rows of the group
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    return placed, parts.select(group, "part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("width"))


def levels_above(width: int) -> int:
    """How many times nodes are hashed in runs until one remains."""
    levels = 0
    while width > 1:
        width, levels = -(-width // RUN), levels + 1
    return levels


def nodes_above(nodes: DataFrame) -> DataFrame:
    """All nodes of trees (tree, level, position, width, digest) from the given level up to their tops."""
    level, found = nodes, nodes
    for _ in range(levels_above(nodes.agg(F.max("width")).first()[0] or 0)):
        runs = level.where("width > 1").groupBy("tree", "level", F.expr(f"position div {RUN}").alias("position"))
        runs = runs.agg(F.max("width").alias("width"), F.array_sort(F.collect_list(F.struct("position", "digest")))["digest"].alias("run"))
        level = saved(runs.select(
            "tree", (F.col("level") + 1).alias("level"), "position", F.expr(f"(width + {RUN - 1}) div {RUN}").alias("width"),
            F.sha2(F.array_join("run", ""), 256).alias("digest"),
        ), "tree-nodes")
        found = found.union(level)
    return found


def _subtree(leaves: list[str], levels: int) -> list[list[str]]:
    """The nodes over some leaves, level by level from the leaves up."""
    found = [leaves]
    for _ in range(levels):
        found.append([hashed(found[-1][i : i + RUN]) for i in range(0, len(found[-1]), RUN)])
    return found


def subtree_tops(leaves: DataFrame) -> DataFrame:
    """The top node of each partition of leaves (tree, part, position, width, leaf), as nodes of a new lowest level."""

    def top(key: tuple, rows: pa.Table) -> pa.Table:
        tree, part = (k.as_py() for k in key)
        width = rows["width"][0].as_py()
        own = _subtree(rows.sort_by("position")["leaf"].to_pylist(), min(SUBTREE_LEVELS, levels_above(width)))
        return pa.table({"tree": [tree], "level": [0], "position": [part], "width": [-(-width // SUBTREE)], "digest": own[-1]})

    columns = leaves.select("tree", "part", "position", "width", "leaf")
    return columns.groupBy("tree", "part").applyInArrow(top, "tree long, level long, position long, width long, digest string")


def ways_up(starts: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each start (tree, position, width): the steps to the top of its tree, with the nodes missing at each.

    A step is the start's place in its run and the digests of the run's other
    nodes. Returns tree, position and way, an array of (step, place, others).
    """
    steps = F.expr(f"explode(filter(sequence(0L, 39L), s -> power({RUN}, s) < width)) as step")
    on_way = starts.select("tree", "position", "width", steps).withColumn("at", F.expr(f"position div cast(power({RUN}, step) as long)"))
    missing = on_way.select("tree", "position", "step", "at", F.explode(F.array(*map(F.lit, range(RUN)))).alias("place"))
    missing = missing.withColumn("node", F.expr(f"at - at % {RUN} + place"))
    known = nodes.select(F.col("tree").alias("of_tree"), F.col("level").alias("of_level"), F.col("position").alias("of_position"), "digest")
    fetched = missing.join(known, F.expr("tree = of_tree and step = of_level and node = of_position"))
    other = F.when(F.col("node") != F.col("at"), F.struct("place", "digest"))  # null, so not collected, for the node on the way
    runs = fetched.groupBy("tree", "position", "step", (F.col("at") % RUN).cast("int").alias("place")).agg(
        F.array_sort(F.collect_list(other))["digest"].alias("others")
    )
    return runs.groupBy("tree", "position").agg(F.array_sort(F.collect_list(F.struct("step", "place", "others"))).alias("way"))


def _fold(digest: str, way: list[tuple[int, list[str]]]) -> str:
    """Hash a node up a way of (place in its run, the run's other nodes)."""
    for place, others in way:
        digest = hashed([*others[:place], digest, *others[place:]])
    return digest


def _prove(root: str):
    """A function that proves all leaves of one partition, given the nodes that it lacks."""

    def prove(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("position")
        digests, received = leaves["leaf"].to_pylist(), leaves["received"].to_pylist()
        own = _subtree(digests, min(SUBTREE_LEVELS, levels_above(leaves["width"][0].as_py())))
        in_tree, over_trees = (
            [(step["place"], step["others"]) for step in fetched[c][0].as_py() or ()] for c in ("way", "way_over_trees")
        )
        subroot = _fold(own[-1][0], in_tree)
        shared = in_tree + over_trees
        shared_text = "".join(d for _, others in shared for d in others)
        folded, proofs, results = {own[-1][0]: _fold(subroot, over_trees)}, [], []
        for i, digest in enumerate(received):
            way = []
            for level in own[:-1]:
                place, start = i % RUN, i - i % RUN
                way.append((place, level[start:i] + level[i + 1 : start + RUN]))
                i //= RUN
            proofs.append(hashed([*(d for _, others in way for d in others), shared_text]))
            top = _fold(digest, way)
            if top not in folded:
                folded[top] = _fold(top, shared)
            results.append(folded[top])
        return pa.table({
            "key": leaves["key"], "leaf": digests, "subroot": [subroot] * len(digests), "root": [root] * len(digests),
            "proof_sha256": proofs, "folded_root": results, "verified": [r == root for r in results],
        })

    return prove


def prove_rows(rows: DataFrame) -> DataFrame:
    """Build the manifest of some rows, prove each of them, and check what was received of it against its proof.

    ``rows`` has source, key, leaf (the digest of the row) and received (the
    digest of the copy to check). Returns key, leaf, subroot (the digest of its
    source), root, proof_sha256 (the digest of its proof), folded_root (what
    the received digest and the proof give) and verified, whether that is the root.

    Sources are in the order of their UTF-8 bytes, null first, and rows of a
    source by key, null first, then by leaf; so repeated rows are leaves of
    their own, side by side. An empty table has an empty result.
    """
    rows = saved(rows.select("source", "key", "leaf", "received"), "leaf-digests")  # so that texts are read once
    placed, shifts = numbered(rows, "source", ["key", "leaf"])
    shifts = saved(shifts, "leaf-shifts")
    sources = shifts.groupBy("source").agg(F.lit(0).alias("all"), F.max("width").alias("width"))
    placed_sources, source_shifts = numbered(sources, "all", ["source"])
    trees = placed_sources.drop("width").join(source_shifts, ["all", "part"])
    trees = saved(trees.select(F.col("source").alias("of_source"), (F.col("place") + F.col("shift")).alias("tree"), F.col("width").alias("trees")), "sources")

    shifts = shifts.join(trees, F.col("source").eqNullSafe(F.col("of_source")))
    shifts = saved(shifts.select("of_source", F.col("part").alias("of_part"), "shift", "width", "tree"), "leaf-shifts")
    leaves = placed.join(shifts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("part") == F.col("of_part")))
    leaves = leaves.select("tree", (F.col("place") + F.col("shift")).alias("position"), "width", "key", "leaf", "received")
    leaves = leaves.withColumn("part", F.expr(f"position div {SUBTREE}"))

    nodes = nodes_above(saved(subtree_tops(leaves), "subtree-tops"))
    subroots = nodes.where("width = 1").join(trees, "tree").select(
        F.lit(0).cast("long").alias("tree"), F.lit(0).cast("long").alias("level"), F.col("tree").alias("position"), F.col("trees").alias("width"), "digest"
    )
    subroots = saved(subroots, "subroots")
    over_trees = nodes_above(subroots)
    root = over_trees.where("width = 1").select("digest").first()

    partitions = nodes.where("level = 0").select("tree", F.col("position").alias("part"))
    ways = ways_up(nodes.where("level = 0"), nodes).withColumnRenamed("position", "part")
    ways_over_trees = ways_up(subroots, over_trees).select(F.col("position").alias("tree"), F.col("way").alias("way_over_trees"))
    fetched = partitions.join(ways, ["tree", "part"], "left").join(ways_over_trees, "tree", "left")
    return leaves.groupBy("tree", "part").cogroup(fetched.groupBy("tree", "part")).applyInArrow(_prove(root[0] if root else ""), _PROOFS)


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove the whole documents table against a copy in which half of the texts lost their line breaks."""
    docs = read_table(spark, data_dir, "documents")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    leaf, altered = leaf_digest(*others, F.col("text")), leaf_digest(*others, F.replace("text", F.lit("\n"), F.lit("")))
    rows = docs.select("source", F.col("doc_id").alias("key"), leaf.alias("leaf"), F.when(damaged, altered).alias("altered"))
    return prove_rows(rows.select("source", "key", "leaf", F.coalesce("altered", "leaf").alias("received"))).withColumnRenamed("key", "doc_id")
