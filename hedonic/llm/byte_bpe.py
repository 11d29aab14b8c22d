"""Byte-level BPE encoding and decoding with a local rank file.

Texts are encoded by the tiktoken library inside Arrow batches. Long texts are
first cut where a token can never span the cut, so that one call handles a
bounded piece; decoding joins the raw bytes of all ids, so characters split
over tokens come back whole.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from hedonic.llm.batches import map_columns
from hedonic.storage import read_table

#: The pattern that splits a text before merging; each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters per call of the encoder, as long as the text has safe cuts.
PIECE_CHARS = 1 << 16
#: The characters that ``\\s`` matches in the split pattern (Unicode's White_Space).
WHITE_SPACE = frozenset("\t\n\x0b\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B))))
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

_encoders: dict[str, tiktoken.Encoding] = {}


def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The encoder for the content of a rank file, built once per worker process."""
    key = sha256(ranks).hexdigest()
    if key not in _encoders:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _encoders[key] = tiktoken.Encoding(key, pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    return _encoders[key]


def _opens_white_space(text: str, at: int) -> bool:
    return text[at] in WHITE_SPACE and text[at - 1] not in WHITE_SPACE


def safe_pieces(text: str, limit: int = PIECE_CHARS) -> Iterator[tuple[str, bool]]:
    """Cut a text into pieces that encode as they do in place, each with whether it is one match of the pattern.

    No match holds white space after another character, so a text can be cut
    before white space that follows one. A longer run of white space matches
    as a whole except for its last character, which may open the next match.
    """
    start = 0
    while len(text) - start > limit:
        cut = start + limit
        while cut > start and not _opens_white_space(text, cut):
            cut -= 1
        if cut == start and text[start] in WHITE_SPACE:
            end = start
            while end < len(text) and text[end] in WHITE_SPACE:
                end += 1
            cut = end if end == len(text) else end - 1
            if cut > start:
                yield text[start:cut], True
                start = cut
                continue
        if cut == start:  # one long run without white space: go on to where it ends
            cut = start + limit
            while cut < len(text) and not _opens_white_space(text, cut):
                cut += 1
        yield text[start:cut], False
        start = cut
    if start < len(text):
        yield text[start:], False


def encode(text: str, bpe: tiktoken.Encoding) -> list[int]:
    ids: list[int] = []
    for piece, single in safe_pieces(text):
        ids += bpe._encode_single_piece(piece) if single else bpe.encode_ordinary(piece)
    return ids


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of each document: doc_id, ids and the SHA-256 digest of the bytes that the ids decode to.

    A null text has no tokens; other columns are ignored.
    """
    ranks = _read_ranks(ranks_path)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(doc_ids: list, texts: list) -> list[list]:
        bpe = encoder(shared.value)
        ids = [encode(t or "", bpe) for t in texts]
        return [doc_ids, ids, [sha256(bpe.decode_bytes(x)).hexdigest() for x in ids]]

    return map_columns(docs.select("doc_id", "text"), run, "doc_id long, ids array<int>, decoded_sha256 string")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The bytes that each row's ids stand for: doc_id, content."""
    shared = encoded.sparkSession.sparkContext.broadcast(_read_ranks(ranks_path))

    def run(doc_ids: list, ids: list) -> list[list]:
        bpe = encoder(shared.value)
        return [doc_ids, [bpe.decode_bytes(x or []) for x in ids]]

    return map_columns(encoded.select("doc_id", "ids"), run, "doc_id long, content binary")


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode each text and decode its ids: doc_id, n_tokens and the SHA-256 digests of the ids and of the decoded bytes.

    The ids are digested as little-endian unsigned 32-bit integers. Equal
    digests of the text and of the decoded bytes prove that nothing was lost.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_read_ranks(ranks_path))

    def run(doc_ids: list, texts: list) -> list[list]:
        bpe = encoder(shared.value)
        out: list[list] = [doc_ids, [], [], []]
        for text in texts:
            ids = encode(text or "", bpe)
            out[1].append(len(ids))
            out[2].append(sha256(np.asarray(ids, dtype="<u4").tobytes()).hexdigest())
            out[3].append(sha256(bpe.decode_bytes(ids)).hexdigest())
        return out

    return map_columns(docs.select("doc_id", "text"), run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _read_ranks(path: str) -> bytes:
    """A rank file holds one short line per token of a vocabulary, whatever the corpus."""
    with open(path, "rb") as file:
        return file.read()


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the whole documents table with the multilingual ranks in $TOKENIZER_DIR."""
    return round_trip(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS))
