"""Token counts and byte-level BPE against the libraries that own the vocabularies."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from hedonic.llm import byte_bpe, token_counts
from tests.llm.rows import ODD_TEXTS, by_id, documents

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.WORD_VOCABULARY)
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    pieces = ["the", "Straße", " ", "  \n", "don't", "<|endoftext|>", "12345", "日本語", "ΣΑΣ", "!?!", "é", "́", "\x1c", "\x85"]
    made = ["".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randrange(60))) for _ in range(300)]
    return [*ODD_TEXTS, *made, "a" * 30_000, "word " * 30_000]


def test_token_counts_equal_the_library(spark, texts):
    library = Tokenizer.from_file(WORDS)
    got = by_id(token_counts.count_tokens(documents(spark, texts), WORDS))
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert [got[i]["n_tokens"] for i in range(len(texts))] == want
    assert all(r["over_limit"] == (r["n_tokens"] > 2048) for r in got.values())


def test_pieces_encode_as_the_whole_text(texts):
    with open(RANKS, "rb") as file:
        bpe = byte_bpe.encoder(file.read())
    for text in texts[:-2]:
        for limit in (3, 7):
            ids = []
            for piece, single in byte_bpe.safe_pieces(text or "", limit):
                ids += bpe._encode_single_piece(piece) if single else bpe.encode_ordinary(piece)
            assert ids == bpe.encode_ordinary(text or "")


def test_round_trip(spark, texts):
    texts = [*texts, " " * 1_500_000 + "x"]
    docs = documents(spark, texts)
    decoded = by_id(byte_bpe.decode_ids(byte_bpe.encode_texts(docs, RANKS), RANKS))
    assert [bytes(decoded[i]["content"]).decode() for i in range(len(texts))] == [t or "" for t in texts]
    digests = docs.selectExpr("doc_id", "sha2(coalesce(text, ''), 256) as want").join(byte_bpe.round_trip(docs, RANKS), "doc_id")
    assert digests.where("want != decoded_sha256").count() == 0
