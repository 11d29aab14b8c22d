"""Exact and near deduplication against plain-Python versions."""

from __future__ import annotations

import random
import re

import pytest

from hedonic.llm import near_dedup
from hedonic.llm.components import connected_components
from hedonic.llm.exact_dedup import DigestIndex, deduplicate
from hedonic.llm.tables import likely_members
from hedonic.storage import new_output_path
from tests.llm.rows import ODD_TEXTS, by_id, documents


def test_longest_copy_stays_and_later_batches_find_it(spark):
    index = DigestIndex(spark, new_output_path(spark, "test-index"), buckets=2)
    texts = ["a b", "a  b", "ab", "c", *ODD_TEXTS]
    first = by_id(deduplicate(documents(spark, texts), index))
    assert [first[i]["keep_id"] for i in range(4)] == [1, 1, 1, 3]
    assert [first[i]["group_size"] for i in range(4)] == [3, 3, 3, 1]
    assert {first[i]["keep_id"] for i in (4, 5, 6)} == {6}  # null, empty and blank are equal; the blank one is longest
    later = documents(spark, ["new", "A B", "a\tb"]).selectExpr("doc_id + 100 as doc_id", "text")
    second = by_id(deduplicate(later, index))
    assert [second[i]["kept"] for i in (100, 101, 102)] == [True, True, False]
    assert second[102]["keep_id"] == 1
    again = by_id(deduplicate(later, index))
    assert {i: r["kept"] for i, r in again.items()} == {i: r["kept"] for i, r in second.items()}


def test_an_index_reopened_with_other_partitions_finds_every_copy(spark):
    location = new_output_path(spark, "test-index")
    docs = documents(spark, [f"text {i}" for i in range(200)])
    index = DigestIndex(spark, location)
    assert deduplicate(docs, index).where("kept").count() == 200
    spark.sql(f"DROP TABLE {index.table}")  # as in a new session
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        again = deduplicate(docs.selectExpr("doc_id + 1000 as doc_id", "text"), DigestIndex(spark, location))
        assert again.count() == 200 and again.where("kept").count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_copy_without_an_id_stays_last(spark):
    docs = spark.createDataFrame([(None, "a"), (5, "a"), (None, "alone")], "doc_id long, text string")
    got = deduplicate(docs, DigestIndex(spark, new_output_path(spark, "test-index"))).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["kept"]) for r in got) == [(0, 0, True), (0, 5, False), (5, 5, True)]


def test_the_filter_passes_every_member_and_few_others(spark):
    rows = spark.range(-20_000, 20_000).selectExpr("xxhash64(id) as key", "id")
    members = rows.where("id % 10 = 0").select("key")
    passed = likely_members(rows, "key", members)
    assert passed.columns == rows.columns
    assert passed.where("id % 10 = 0").count() == 4000 and passed.count() < 10_000
    assert likely_members(rows, "key", members.limit(0)).count() == 0


def test_empty_batch(spark):
    index = DigestIndex(spark, new_output_path(spark, "test-index"), buckets=2)
    assert deduplicate(documents(spark, []), index).count() == 0
    assert near_dedup.near_duplicates(documents(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, x) for x in range(101, 110)] + [(300, 200), (7, 7)]
    got = by_id(connected_components(spark.createDataFrame(links, "a long, b long")), "node")
    assert {n: r["component"] for n, r in got.items()} == {
        **{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 110)}, 200: 200, 300: 200,
    }


def _brute_force(texts, size):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(size, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    return sets, component


@pytest.mark.parametrize("capacity", [None, 2500])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, capacity):
    """With a small capacity, one group of copies takes the path for clusters beyond one task."""
    if capacity:
        monkeypatch.setattr(near_dedup, "CLUSTER_SHINGLES", capacity)
        monkeypatch.setattr(near_dedup, "NODE_SKETCHES", 25)
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = []
    for copies in (1, 2, 5, 40):
        for _ in range(4 if copies < 40 else 1):
            base = [rng.choice(vocabulary) for _ in range(120)]
            for _ in range(copies):
                words = [rng.choice(vocabulary) if rng.random() < 0.03 else w for w in base]
                texts.append(" ".join(w.upper() if rng.random() < 0.1 else w for w in words))
    texts += [texts[3], texts[3], "one", "One", "two words", *ODD_TEXTS]
    sets, component = _brute_force(texts, 2)
    got = by_id(near_dedup.near_duplicates(documents(spark, texts), shingle_words=2))
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i]["component_id"] for i in range(len(texts))] == component
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got.values())


def test_distant_members_of_a_large_group_are_found(spark, monkeypatch):
    """Copies that differ more than most still join a group far larger than one task compares."""
    monkeypatch.setattr(near_dedup, "CLUSTER_SHINGLES", 3000)
    monkeypatch.setattr(near_dedup, "NODE_SKETCHES", 20)
    rng = random.Random(11)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(400):
        words = list(base)
        for place in rng.sample(range(120), 5 if i % 4 == 0 else 1):
            words[place] = f"x{i}-{place}"
        texts.append(" ".join(words))
    _, component = _brute_force(texts, 2)
    got = by_id(near_dedup.near_duplicates(documents(spark, texts), shingle_words=2))
    assert [got[i]["component_id"] for i in range(len(texts))] == component


def test_near_copies_without_an_id(spark):
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(None, words), (3, words), (2, words), (4, words + " more"), (None, "alone in here"), (None, "one two"), (None, "One two"), (7, "seven")]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()
    assert sorted((r["n_shingles"], r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == [
        (1, 0, 0, False), (1, 0, 0, True), (1, 7, 7, True), (2, 0, 0, True),
        (59, 0, 2, False), (59, 2, 2, True), (59, 3, 2, False), (60, 4, 2, False),
    ]


def test_thousands_of_repeated_rows_are_compared_once(spark, monkeypatch):
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(5, words)] * 3000 + [(2, words + " more"), (9, "other")]
    compared = []
    links = near_dedup._links_in_groups
    monkeypatch.setattr(near_dedup, "_links_in_groups", lambda rows, f: compared.append(rows.count()) or links(rows, f))
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2)
    counts = {tuple(r)[:3]: r["count"] for r in got.groupBy("doc_id", "component_id", "kept").count().collect()}
    assert counts == {(5, 2, False): 3000, (2, 2, True): 1, (9, 9, True): 1}
    assert compared[-1] == 2
