"""The finished columns of the document and page reports against plain-Python versions, on tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from itertools import combinations

import pytest
import tiktoken
from tiktoken.load import load_tiktoken_bpe
from tokenizers import Tokenizer

from hedonic.llm import byte_bpe, decontamination, exact_dedup, html_extraction, near_dedup, quality, secret_scan, token_counts, toxicity, warc
from hedonic.storage import read_table
from tests.llm.rows import by_id

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACES = re.compile(r"[\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r["doc_id"]: r["text"] or "" for r in read_table(spark, odd, "documents").collect()}


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def plain(rows: dict, *columns: str) -> dict:
    return {i: tuple(r[c] for c in columns) for i, r in rows.items()}


def test_main_texts(spark, odd):
    pages = by_id(read_table(spark, odd, "pages"), "page_id")
    got = by_id(html_extraction.extract_pages(spark, odd), "page_id")
    assert plain(got, "url") == plain(pages, "url")
    for i, r in got.items():
        assert r["n_chars"] == len(r["text"]) and r["text"] == r["text"].strip()
        assert pages[i]["html"] or r["text"] == ""


def test_near_duplicates(spark, odd, texts):
    shingles = {}
    for i, text in texts.items():
        words = [w for w in SPACES.split(text.translate(LOWER)) if w]
        shingles[i] = {tuple(words[k : k + 2]) for k in range(max(1, len(words) - 1))} if words else set()
    smallest = {i: i for i in texts}

    def root(i):
        while smallest[i] != i:
            i = smallest[i]
        return i

    for a, b in combinations(sorted(texts), 2):
        x, y = shingles[a], shingles[b]
        if x and y and 10 * min(len(x), len(y)) >= 8 * max(len(x), len(y)):
            both = len(x & y)
            if 100 * both >= 80 * (len(x) + len(y) - both):
                low, high = sorted((root(a), root(b)))
                smallest[high] = low
    want = {i: (len(shingles[i]), root(i), root(i) == i) for i in texts}
    assert plain(by_id(near_dedup.group_documents(spark, odd)), "n_shingles", "component_id", "kept") == want


def test_archived_pages(spark, odd):
    payloads = {r["page_id"]: (r["html"] or "").encode() for r in read_table(spark, odd, "pages").collect()}
    original = {}
    for i in sorted(payloads):
        original[payloads[i]] = i
    want = {}
    for i, p in payloads.items():
        revisit = len(p) >= 1000 and original[p] != i
        want[i] = (len(p), hashlib.sha1(p).hexdigest(), "revisit" if revisit else "response", original[p] if revisit else None)
    got = by_id(warc.archive_pages(spark, odd), "page_id")
    assert plain(got, "payload_bytes", "payload_digest", "record_type", "refers_to") == want


@pytest.mark.parametrize(("query", "folds", "fold"), [(toxicity.score_documents, 4, 2), (quality.score_documents, 5, 0)])
def test_scores(spark, odd, texts, query, folds, fold):
    got = by_id(query(spark, odd))
    assert {i: r["held_out"] for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % folds == fold for i in texts}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3) for r in got.values())


def test_secret_listings(spark, odd, texts):
    forms = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", 6),
        "access": (r"(AKIA[A-Z0-9]+)", 20),
        "hex": (r"([0-9a-f]+)", 24),
    }
    got = by_id(secret_scan.scan_document_secrets(spark, odd))
    assert set(got) == set(texts)
    for i, text in texts.items():
        spans = [
            (m.start(), place, f"{kind}:{m.start()}:{m.end()}")
            for place, (kind, (pattern, least)) in enumerate(forms.items())
            for m in re.finditer(pattern, text, re.ASCII)
            if len(m[1]) >= least
        ]
        listed = [s for *_, s in sorted(spans)]
        r = got[i]
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s.startswith(kind) for s in listed) for kind in forms]
        assert r["base_sha256"] == sha256(",".join(listed))
        assert set(listed) <= set(r["spans"].split(",")) if listed else "assign" not in r["spans"]


def test_exact_copies(spark, odd, texts):
    groups: dict = {}
    for i, text in texts.items():
        groups.setdefault(SPACES.sub("", text), []).append(i)
    want = {}
    for content, ids in groups.items():
        stays = min(ids, key=lambda i: (-len(texts[i]), i))
        want |= {i: (stays, len(ids), i == stays, sha256(content)) for i in ids}
    assert plain(by_id(exact_dedup.deduplicate_documents(spark, odd)), "keep_id", "group_size", "kept", "text_sha256") == want


def test_token_counts(spark, odd, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.WORD_VOCABULARY))
    counts = {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    want = {i: (len(t.encode()), counts[i], counts[i] > 2048) for i, t in texts.items()}
    assert plain(by_id(token_counts.count_document_tokens(spark, odd)), "n_bytes", "n_tokens", "over_limit") == want


def test_token_ids(spark, odd, texts):
    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.MULTILINGUAL_RANKS))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = {}
    for i, text in texts.items():
        ids = library.encode_ordinary(text)
        want[i] = (len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(text))
    assert plain(by_id(byte_bpe.encode_documents(spark, odd)), "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_benchmark_hits(spark, odd, texts):
    def words(text):
        return [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER)) if w]

    windows: dict = {}
    for r in read_table(spark, odd, "benchmark").collect():
        item = words(r["text"])
        for k in range(max(1, len(item) - 9) if item else 0):
            windows.setdefault(tuple(item[k : k + 10]), set()).add(str(r["item_id"]))
    sizes, want = {len(w) for w in windows}, {}
    for i, text in texts.items():
        found, hit, items = words(text), set(), set()
        for size in sizes:
            for k in range(len(found) - size + 1):
                if tuple(found[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    items |= windows[tuple(found[k : k + size])]
        want[i] = (len(found), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit))
    got = by_id(decontamination.check_documents(spark, odd))
    assert plain(got, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want
