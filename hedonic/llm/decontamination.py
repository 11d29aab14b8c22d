"""Find benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words, and a window is a
set of shorter shingles. A document holds a window only if it holds all its
shingles, so it is enough to look for one of them: the one that the documents
contain least often. Where it occurs, its offset gives the only place the
window can start; the window must lie within the text and agree word by word.

The benchmark is the small side. It is dealt into blocks of bounded size, kept
as arrays of word hashes, and each block is sent to the executors in turn;
documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.batches import map_columns
from hedonic.storage import read_table

WINDOW_WORDS, SHINGLE_WORDS = 10, 5
#: Characters of benchmark text in one block, which takes some 10 bytes of memory for each of them.
BLOCK_CHARS = 16_000_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Maps A-Z to a-z and every ASCII character but letters and digits to a space.
_WORD_BYTES = bytes(
    b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-case runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive word hashes: a polynomial of them, as uniform as they are."""
    count = max(len(words) - size + 1, 0)
    total = words[:count].copy()
    for i in range(1, size):
        total *= _FACTOR
        total += words[i : i + count]
    return total


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


class Block:
    """The windows of some benchmark items, and the shingles to look for.

    ``words`` holds the word hashes of all items, one after the other. Windows
    with the same words are one window, which has a start in ``words``, a size
    and the items that contain it.
    """

    def __init__(self, items: list[tuple[str, str | None]], window_words: int):
        texts = [word_hashes(words_of(text)) for _, text in items]
        self.names = [name for name, _ in items]
        self.words = np.concatenate([*texts, np.zeros(0, dtype=np.uint64)])
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        parts = []  # start, size, item and hash of every window
        for item, (text, end) in enumerate(zip(texts, ends)):
            size = min(window_words, len(text))
            if size:
                hashes = shingle_hashes(text, size)
                starts = np.arange(len(hashes)) + end - len(text)
                parts.append((starts, np.full(len(hashes), size), np.full(len(hashes), item), hashes * _FACTOR + np.uint64(size)))
        starts, sizes, owners, hashes = (np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, dtype=np.int64) for i in range(4))
        _, first, window = np.unique(hashes, return_index=True, return_inverse=True)
        self.starts, self.sizes = starts[first], sizes[first]
        by_window = np.argsort(window, kind="stable")
        self.owners, self.owner_ends = owners[by_window], np.cumsum(np.bincount(window, minlength=len(first)))
        #: For each size of shingles: the known ones in order, and for each the windows that it stands for, with its offset.
        self.shingles = {int(n): self._shingles_of(int(n))[0] for n in np.unique(np.minimum(self.sizes, SHINGLE_WORDS))}
        self.places: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def _shingles_of(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct shingles of a size; the windows made of them; and the number of each window's shingle at each offset, or -1."""
        windows = np.flatnonzero(np.minimum(self.sizes, SHINGLE_WORDS) == size)
        everywhere = shingle_hashes(self.words, size)
        offsets = np.arange(self.sizes[windows].max() - size + 1)
        inside = offsets <= (self.sizes[windows] - size)[:, None]
        known, number = np.unique(everywhere[(self.starts[windows][:, None] + offsets)[inside]], return_inverse=True)
        numbers = np.full(inside.shape, -1)
        numbers[inside] = number
        return known, windows, numbers

    def keep_rarest(self, counts: dict[int, int]) -> None:
        """Keep only the prefix that containment needs: each window's rarest shingle. One that no document has rules the window out."""
        for size in self.shingles:
            known, windows, numbers = self._shingles_of(size)
            often = np.array([*(counts.get(k, 0) for k in known.tolist()), np.iinfo(np.int64).max])
            offset = often[numbers].argmin(axis=1)
            rarest = numbers[np.arange(len(windows)), offset]
            found = np.flatnonzero(often[rarest] > 0)
            order = found[np.argsort(rarest[found], kind="stable")]
            self.shingles[size], number = np.unique(known[rarest[order]], return_inverse=True)
            self.places[size] = windows[order], offset[order], np.searchsorted(number, np.arange(len(self.shingles[size]) + 1))

    def found(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where a document has known shingles of a size, and their numbers."""
        own, known = shingle_hashes(hashes, size), self.shingles[size]
        if not len(known):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        number = np.minimum(np.searchsorted(known, own), len(known) - 1)
        at = np.flatnonzero(known[number] == own)
        return at, number[at]

    def match(self, hashes: np.ndarray, hit: np.ndarray) -> set[str]:
        """Mark the document words that windows cover in ``hit``; return the items of those windows."""
        matched: set[int] = set()
        for size, (windows, offsets, ends) in self.places.items():
            for at, number in zip(*(x.tolist() for x in self.found(hashes, size))):
                for place in range(ends[number], ends[number + 1]):
                    window, start = windows[place], at - offsets[place]
                    length = self.sizes[window]
                    own = self.words[self.starts[window] : self.starts[window] + length]
                    if start >= 0 and np.array_equal(hashes[start : start + length], own):
                        hit[start : start + length] = True
                        matched.add(int(window))
        return {self.names[i] for w in matched for i in self.owners[self.owner_ends[w - 1] if w else 0 : self.owner_ends[w]]}


def _count_shingles(docs: DataFrame, shared) -> dict[int, int]:
    """How often the documents contain each shingle of a block; one row per shingle of the block comes back."""

    def run(texts: list) -> list[list]:
        block, counts = shared.value, {}
        for text in texts:
            hashes = word_hashes(words_of(text))
            for size, known in block.shingles.items():
                for shingle in known[block.found(hashes, size)[1]].tolist():
                    counts[shingle] = counts.get(shingle, 0) + 1
        return [np.array(list(counts), dtype=np.uint64).view(np.int64).tolist(), list(counts.values())]

    totals = map_columns(docs.select("text"), run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return {r["shingle"] % (1 << 64): r["n"] for r in totals.collect()}


def _marker(shared) -> Callable[[Column, Column, Column], Column]:
    """A column function that adds a block's matches to ``hit`` (one byte per word) and ``items``."""

    def mark(texts: pa.Array, hits: pa.Array, items: pa.Array) -> pa.Array:
        found_hits, found_items = [], []
        for text, old_hit, old_items in zip(texts, hits, items):
            hashes = word_hashes(words_of(text.as_py()))
            hit = np.frombuffer(old_hit.as_py(), dtype=bool).copy() if old_hit.is_valid else np.zeros(len(hashes), dtype=bool)
            found_items.append(sorted(shared.value.match(hashes, hit).union(old_items.as_py())))
            found_hits.append(hit.tobytes())
        return pa.StructArray.from_arrays([pa.array(found_hits, pa.binary()), pa.array(found_items, pa.list_(pa.string()))], ["hit", "items"])

    # Called nondeterministic so that Spark evaluates it once, even where a filter follows.
    return F.arrow_udf(mark, "struct<hit: binary, items: array<string>>").asNondeterministic()


def mark_rows(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Each row of ``docs``, with all its columns, as the struct ``row`` beside n_words, n_hit and items.

    ``docs`` needs text, ``benchmark`` item_id and text. n_hit counts the
    document's words inside any occurrence of a window; items lists the item_ids
    of those windows as sorted text. An item with fewer words than a window is
    one window; a text that is null or has no words matches nothing. Repeated
    rows are marked alike, and long texts whole.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    blocks = 1 + int(items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // BLOCK_CHARS
    marked = docs.select(
        F.struct("*").alias("row"), F.struct(F.lit(None).cast("binary").alias("hit"), F.array().cast("array<string>").alias("items")).alias("found")
    )
    for number in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
        block = Block([tuple(r) for r in own.collect()], window_words)
        block.keep_rarest(_count_shingles(docs, spark.sparkContext.broadcast(block)))
        mark = _marker(spark.sparkContext.broadcast(block))
        marked = marked.select("row", mark("row.text", "found.hit", "found.items").alias("found"))
    return marked.select(
        "row",
        F.octet_length("found.hit").cast("long").alias("n_words"),
        F.octet_length(F.replace("found.hit", F.lit(b"\x00"), F.lit(b""))).cast("long").alias("n_hit"),
        "found.items",
    )


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, n_hit and items of each document; see :func:`mark_rows`."""
    return mark_rows(docs.select("doc_id", "text"), benchmark, window_words).select("row.doc_id", "n_words", "n_hit", "items")


def check_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look for the whole benchmark table in the whole documents table."""
    found = find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
