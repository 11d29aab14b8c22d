"""Count the tokens of texts under a word-level BPE vocabulary, without producing ids.

Each word starts as one symbol per byte. A heap repeatedly yields the adjacent
pair of lowest rank, a linked list joins the pair, and every merge removes one
symbol: the count is the number of symbols minus the number of merges.
"""

from __future__ import annotations

import json
import os
from hashlib import sha256
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hedonic.llm.batches import map_columns
from hedonic.storage import read_table

#: Words whose counts a worker remembers; it starts afresh beyond them.
REMEMBERED_WORDS = 1_000_000
WORD_VOCABULARY = "word_bpe_49k.json"


def count_merged(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left after all merges, lowest rank first and leftmost among equals."""
    size = left = len(symbols)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    rank_of = ranks.get
    heap = [(rank, i) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := rank_of(pair)) is not None]
    heapify(heap)
    while heap:
        rank, i = heappop(heap)
        j = after[i]
        if j >= size or rank_of((symbols[i], symbols[j])) != rank:
            continue  # one of the two has been merged meanwhile
        symbols[i] += symbols[j]
        symbols[j] = ""
        after[i] = k = after[j]
        after[j] = size
        left -= 1
        if k < size:
            before[k] = i
            if (new := rank_of((symbols[i], symbols[k]))) is not None:
                heappush(heap, (new, i))
        if (h := before[i]) >= 0 and (new := rank_of((symbols[h], symbols[i]))) is not None:
            heappush(heap, (new, h))
    return left


class TokenCounter:
    """Counts tokens as the tokenizer definition (a JSON text) prescribes.

    Special tokens that stand in a text are one token each; none are added.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(parts["model"]["merges"])}
        self.suffix = parts["model"]["end_of_word_suffix"] or ""
        self.normalize = Tokenizer.from_str(definition).normalizer.normalize_str
        self.words = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.specials = regex.compile("|".join(regex.escape(t["content"]) for t in parts["added_tokens"]))
        letters = ByteLevel.alphabet()
        printable = sorted(c for c in letters if ord(c) < 256)
        shifted = iter(sorted(c for c in letters if ord(c) >= 256))
        self.letter = [chr(b) if chr(b) in printable else next(shifted) for b in range(256)]
        self.seen: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        symbols = [self.letter[b] for b in word.encode()]
        symbols[-1] += self.suffix
        return count_merged(symbols, self.ranks)

    def count(self, text: str) -> int:
        parts = self.specials.split(text)
        total, seen = len(parts) - 1, self.seen
        for part in parts:
            for word in self.words(self.normalize(part)):
                if (n := seen.get(word)) is None:
                    if len(seen) >= REMEMBERED_WORDS:
                        seen.clear()
                    n = self.count_word(word)
                    if len(word) < 100:
                        seen[word] = n
                total += n
        return total


_counters: dict[str, TokenCounter] = {}


def counter(definition: str) -> TokenCounter:
    """The counter for a tokenizer definition, built once per worker process."""
    key = sha256(definition.encode()).hexdigest()
    if key not in _counters:
        _counters[key] = TokenCounter(definition)
    return _counters[key]


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 2048) -> DataFrame:
    """Size of each text: doc_id, n_bytes (UTF-8), n_tokens and whether it is over ``limit`` tokens.

    A null text counts as empty, with no tokens; columns other than doc_id and
    text are ignored.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(doc_ids: list, texts: list) -> list[list]:
        count = counter(shared.value).count
        tokens = [count(t or "") for t in texts]
        return [doc_ids, [len((t or "").encode()) for t in texts], tokens, [n > limit for n in tokens]]

    return map_columns(docs.select("doc_id", "text"), run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of the whole documents table with the word vocabulary in $TOKENIZER_DIR."""
    return count_tokens(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
