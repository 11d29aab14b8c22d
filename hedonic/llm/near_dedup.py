"""Find near-duplicate documents with a chosen-path similarity join.

A document is its set of word shingles; documents are linked when the Jaccard
similarity of their full sets reaches a threshold, and every connected group
keeps its smallest id.

1. Equal sets collapse to one representative, so exact copies cost nothing.
2. Each representative gets a sketch of minwise tokens. A tree sends it down a
   path: at every node, the node itself chooses which token decides the next
   branch. All members of a node are compared by sketch. There are as many
   independent trees as their depth needs for a pair at the threshold to be
   missed only with a chance below ``MISS_CHANCE``.
3. Documents with similar sketches form candidate clusters. Each document's
   full set travels once, to its cluster, where links are confirmed exactly. A
   cluster beyond the size of one task is branched by trees in the same way.

A node beyond the size of one task is compared in parts: first each part in
itself, then all members that are outside the node's largest connected group
with every part. So no pair is left out, however large a group is.

Only documents that are not yet connected are compared, so a group of
thousands of alike copies takes nearly linear time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.batches import map_columns
from hedonic.llm.components import connected_components
from hedonic.llm.tables import document_key, likely_members, saved
from hedonic.storage import read_table

THRESHOLD = 0.8
SHINGLE_WORDS = 5
#: Minwise tokens per sketch, 16 bits each.
SKETCH_TOKENS = 128
#: How far the share of equal tokens may fall below the similarity, in standard deviations.
SKETCH_SLACK = 4.0
#: Chance that all trees miss a pair at the threshold.
MISS_CHANCE = 1e-6
#: Depths that trees can have. Deeper ones part unlike documents better, but more of them are needed.
DEPTHS = (2, 3, 4, 6, 8)
#: Trees that tell what a depth would cost.
SAMPLE_TREES = 3
#: Sketches in one node, and shingles in one cluster, that a task compares.
NODE_SKETCHES, CLUSTER_SHINGLES = 4_000, 4_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 63, SKETCH_TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``size`` words; a shorter text is one shingle.

    Words are separated by ASCII white space, and A-Z are lower-cased.
    """
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    if not words:
        return hashes
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        total = _mix(total * _ODD + hashes[i : i + count])
    return np.unique(total)


def sketch(shingles: np.ndarray) -> bytes:
    """The minwise tokens of a non-empty set."""
    least = np.full(SKETCH_TOKENS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[start : start + 1024, None] * _MULTIPLIERS).min(axis=0), out=least)
    return (_mix(least) >> np.uint64(48)).astype(np.uint16).tobytes()


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    def run(doc_ids: list, keys: list, texts: list) -> list[list]:
        sets = [shingle_set(t or "", size) for t in texts]
        return [
            doc_ids,
            keys,
            [len(s) for s in sets],
            [md5(s.tobytes()).digest() if len(s) else None for s in sets],
            [sketch(s) if len(s) else None for s in sets],
        ]

    schema = "doc_id long, document_key long, n_shingles long, set_key binary, sketch binary"
    return map_columns(docs.select("doc_id", document_key().alias("document_key"), "text"), run, schema)


def _paths(active: DataFrame, depth: int) -> DataFrame:
    """The node that each (rep, tree) reaches at a depth."""

    def run(reps: list, trees: list, sizes: list, sketches: list) -> list[list]:
        tokens = np.frombuffer(b"".join(sketches), dtype=np.uint16).reshape(len(reps), SKETCH_TOKENS)
        rows, node = np.arange(len(reps)), _mix(np.array(trees, dtype=np.uint64) + _ODD)
        for level in range(depth):
            place = _mix(node + np.uint64(level)) % np.uint64(SKETCH_TOKENS)
            node = _mix(node * _ODD + (place << np.uint64(16)) + tokens[rows, place.astype(np.int64)])
        return [node.view(np.int64).tolist(), reps, trees, sizes]

    return map_columns(active.select("rep", "tree", "weight", "sketch"), run, "node long, rep long, tree int, weight long", rows=5000)


def trees_needed(threshold: float, depth: int) -> int:
    """How many trees of a depth miss a pair at the threshold with ``MISS_CHANCE`` at most.

    The share of equal tokens in two sketches varies around the similarity, and a
    tree keeps the pair together with that share to the power of the depth.
    """
    equal = np.arange(SKETCH_TOKENS + 1)
    chance = np.array([math.comb(SKETCH_TOKENS, k) * threshold**k * (1 - threshold) ** (SKETCH_TOKENS - k) for k in equal.tolist()])
    parted = 1 - (equal / SKETCH_TOKENS) ** depth
    trees = 1
    while chance @ parted**trees > MISS_CHANCE:
        trees += 1
    return trees


def _nodes(reps: DataFrame, trees: range, depth: int) -> DataFrame:
    """The nodes with company that trees of a depth lead to: node, rep, weight and the node's total weight."""
    placed = saved(_paths(reps.withColumn("tree", F.explode(F.array(*map(F.lit, trees)))), depth), "tree-nodes")
    sizes = placed.groupBy("node").agg(F.count("*").alias("members"), F.sum("weight").alias("total"))
    return saved(placed.join(saved(sizes.where("members > 1"), "node-sizes"), "node").select("node", "rep", "weight", "total"), "shared-nodes")


def branch(reps: DataFrame, capacity: int, threshold: float) -> DataFrame:
    """Send each representative (rep, weight, sketch) down enough trees to meet all that are similar to it.

    Returns node, rep, weight and total. Where nodes of the first depth exceed
    ``capacity``, trees take the depth at which comparing all nodes moves the
    least weight.
    """
    nodes = _nodes(reps, range(trees_needed(threshold, DEPTHS[0])), DEPTHS[0])
    if nodes.where(F.col("total") > capacity).isEmpty():
        return nodes

    def cost(depth: int) -> float:
        sample = reps.withColumn("tree", F.explode(F.array(*map(F.lit, range(SAMPLE_TREES)))))
        sizes = _paths(sample, depth).groupBy("node").agg(F.sum("weight").alias("total"))
        moved = F.sum(F.col("total") * F.greatest(F.lit(1.0), 4 * F.col("total") / capacity))
        return trees_needed(threshold, depth) * sizes.agg(moved).first()[0]

    depth = min(DEPTHS, key=cost)
    return nodes if depth == DEPTHS[0] else _nodes(reps, range(trees_needed(threshold, depth)), depth)


def _linked(labels: np.ndarray, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Connected groups of the graph over the places of ``labels`` where ``similar(i, others)`` tells i's neighbours.

    Items of one label are known to be connected. Yields links that connect
    these labels further. Each item is compared only with those that nothing
    has reached yet.
    """
    apart = np.arange(len(labels))
    while len(apart) > 1:
        known = labels[apart] == labels[apart[0]]
        first, reached, apart = apart[0], apart[known].tolist(), apart[~known]
        while reached and len(apart):
            near = similar(reached.pop(), apart)
            if near.any():
                for other in apart[near]:
                    yield first, other
                near = np.isin(labels[apart], labels[apart[near]])
                reached += apart[near].tolist()
                apart = apart[~near]


Links = Callable[[list, np.ndarray], Iterator[tuple[int, int]]]


def _links_in_groups(rows: DataFrame, links: Links) -> DataFrame:
    """Bring the rows (node, rep, label, content) of each node together and link (a, b) the connected ones."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def found(reps: list, labels: list, contents: list) -> Iterator[tuple[int, int]]:
        if len(reps) > 1:
            yield from ((reps[i], reps[j]) for i, j in links(contents, np.array(labels)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, reps, labels, contents = None, [], [], []
        for batch in batches:
            pairs = []
            for next_node, rep, label, content in zip(*(c.to_pylist() for c in batch.columns)):
                if next_node != node:
                    pairs += found(reps, labels, contents)
                    node, reps, labels, contents = next_node, [], [], []
                reps.append(rep)
                labels.append(label)
                contents.append(content)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*pairs) if pairs else ([], []))], schema=schema)
        last = list(found(reps, labels, contents))
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*last) if last else ([], []))], schema=schema)

    rows = rows.select("node", "rep", "label", "content").repartition("node").sortWithinPartitions("node", "rep")
    return rows.mapInArrow(run, "a long, b long")


def _meetings(large: DataFrame, components: DataFrame, capacity: int) -> DataFrame:
    """Groups (node, rep, label) in which the members of large nodes meet all that they may still be linked to.

    ``large`` has node, rep, weight, parts and part. Members of a node's largest
    component need not meet each other; all others meet every part of the node.
    """
    known = components.select(F.col("node").alias("rep"), "component")
    members = saved(large.join(known, "rep", "left").withColumn("label", F.coalesce("component", "rep")).drop("component"), "large-nodes")
    labels = members.groupBy("node", "label").agg(F.sum("weight").alias("weight"))
    sizes = labels.groupBy("node").agg(
        F.max_by("label", F.struct("weight", "label")).alias("largest"), (F.sum("weight") - F.max("weight")).alias("outside")
    )
    sizes = saved(sizes.where("outside > 0").withColumn("blocks", F.ceil(2 * F.col("outside") / capacity)), "large-node-sizes")
    members = members.join(sizes, "node")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    block = F.pmod(F.xxhash64("rep", "node"), "blocks")
    outside = members.where("label != largest").select("node", "rep", "label", block.alias("block"), every("parts").alias("part"))
    whole = members.select("node", "rep", "label", every("blocks").alias("block"), "part")
    return outside.union(whole).distinct().select(F.xxhash64("node", "block", "part").alias("node"), "rep", "label")


def _connected(nodes: DataFrame, contents: DataFrame, links: Links, capacity: int) -> DataFrame:
    """Components of the links between all members of each node.

    ``nodes`` has node, rep, weight and total, ``contents`` rep and content.
    """
    parts = F.ceil(2 * F.col("total") / capacity)
    large = nodes.where(F.col("total") > capacity).withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("node", "rep"), "parts"))
    groups = nodes.where(F.col("total") <= capacity).select("node", "rep")
    groups = groups.union(large.select(F.xxhash64("node", "part").alias("node"), "rep")).withColumn("label", F.col("rep"))
    found = saved(_links_in_groups(groups.join(contents, "rep"), links), "found-links")
    components = saved(connected_components(found), "components")
    if large.isEmpty():
        return components
    more = _links_in_groups(_meetings(large, components, capacity).join(contents, "rep"), links)
    return saved(connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)), "components")


def _sketch_links(threshold: float) -> Links:
    least = SKETCH_TOKENS * threshold - SKETCH_SLACK * math.sqrt(SKETCH_TOKENS * threshold * (1 - threshold))

    def links(sketches: list, labels: np.ndarray) -> Iterator[tuple[int, int]]:
        tokens = np.frombuffer(b"".join(sketches), dtype=np.uint16).reshape(len(sketches), SKETCH_TOKENS)
        return _linked(labels, lambda i, others: (tokens[others] == tokens[i]).sum(axis=1) >= least)

    return links


def _set_links(threshold: float) -> Links:
    percent = round(100 * threshold)

    def links(contents: list, labels: np.ndarray) -> Iterator[tuple[int, int]]:
        sizes = np.array([len(c) // 8 for c in contents])
        ends = np.cumsum(sizes)
        _, places = np.unique(np.frombuffer(b"".join(contents), dtype=np.uint64), return_inverse=True)
        mark = np.zeros(places.max() + 1, dtype=bool)

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            near = np.zeros(len(others), dtype=bool)
            fits = np.flatnonzero((100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])))
            own = places[ends[i] - sizes[i] : ends[i]]
            mark[own] = True
            for k in fits:
                j = others[k]
                common = np.count_nonzero(mark[places[ends[j] - sizes[j] : ends[j]]])
                near[k] = 100 * common >= percent * (sizes[i] + sizes[j] - common)
            mark[own] = False
            return near

        return _linked(labels, similar)

    return links


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """Group near-duplicate documents: doc_id, n_shingles, component_id, kept and document_key, one row per document.

    ``docs`` needs doc_id and text; other columns are ignored. Texts
    are linked when the intersection of their shingle sets is at least
    ``threshold`` (a whole percentage) of the union. component_id is the
    smallest doc_id reachable over links, and kept marks that document. Documents
    without an id come last: one of them is kept only where no other has an id.
    A null text or one without words has an empty set and stands alone. Repeated
    rows are one document to compare and share its group. A long text counts
    whole; its set must fit into a task's memory.
    """
    profiles = saved(_profiles(docs, shingle_words), "set-profiles")
    first = F.min(F.struct(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "document_key").alias("least"), "n_shingles", "sketch"))
    classes = profiles.where("n_shingles > 0").groupBy("set_key").agg(first.alias("r")).select("set_key", "r.*")
    classes = saved(classes.withColumn("rep", F.monotonically_increasing_id()), "set-classes")

    nodes = branch(classes.select("rep", F.lit(1).cast("long").alias("weight"), "sketch"), NODE_SKETCHES, threshold)
    candidates = _connected(nodes, classes.select("rep", F.col("sketch").alias("content")), _sketch_links(threshold), NODE_SKETCHES)

    clustered = candidates.join(classes.select(F.col("rep").alias("node"), "n_shingles", "sketch"), "node")
    clustered = clustered.select(F.col("node").alias("rep"), "component", F.col("n_shingles").alias("weight"), "sketch")
    totals = saved(clustered.groupBy("component").agg(F.sum("weight").alias("total")), "cluster-sizes")
    sized = clustered.join(totals, "component")
    clusters = sized.where(F.col("total") <= CLUSTER_SHINGLES).select(F.col("component").alias("node"), "rep", "weight", "total")
    large = saved(sized.where(F.col("total") > CLUSTER_SHINGLES).select("rep", "weight", "sketch"), "large-clusters")
    if not large.isEmpty():
        clusters = clusters.union(branch(large, CLUSTER_SHINGLES, threshold))

    def run(reps: list, texts: list) -> list[list]:
        return [reps, [shingle_set(t or "", shingle_words).tobytes() for t in texts]]

    wanted = candidates.select(F.col("node").alias("rep")).join(classes.select("rep", "least.document_key"), "rep")
    wanted = saved(wanted, "compared-documents")
    # One text for each set: rows that repeat it are left out before they are shuffled.
    texts = likely_members(docs.select(document_key().alias("document_key"), "text"), "document_key", wanted)
    texts = texts.dropDuplicates(["document_key"]).join(wanted, "document_key")
    sets = map_columns(texts.select("rep", "text"), run, "rep long, content binary")
    components = _connected(clusters, sets, _set_links(threshold), CLUSTER_SHINGLES)

    groups = classes.select("set_key", "rep", "least").join(components.withColumnRenamed("node", "rep"), "rep", "left")
    groups = saved(groups.select("set_key", F.coalesce("component", "rep").alias("component"), "least"), "set-components")
    stays = saved(groups.groupBy("component").agg(F.min("least").alias("stays")), "kept-documents")
    groups = saved(groups.join(stays, "component").select("set_key", "stays"), "set-groups")
    alone = F.isnull("stays")
    return profiles.select("doc_id", "document_key", "n_shingles", "set_key").join(groups, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("component_id"),
        (alone | (F.col("document_key") == F.col("stays.document_key"))).alias("kept"),
        "document_key",
    )


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the whole documents table by its two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2).drop("document_key")
