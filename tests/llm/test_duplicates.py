"""Exact copies, near copies and repeated byte strings, against plain versions on small rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from quarry.llm import jaccard, repeats
from quarry.llm.components import components
from quarry.llm.exact import exact_duplicates

SCHEMA = "doc_id long, text string, keep_id string, signature int"  # the last two clash with names used inside


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def test_exact_duplicates(spark):
    rows = [(1, "Same É"), (2, "sAME É"), (3, "same é"), (4, None), (5, ""), (6, "x"), (6, "x"), (None, "x"), (None, "lone"), (7, "y" * 50_000)]
    got = exact_duplicates(table(spark, rows)).collect()
    assert len(got) == len(rows)
    by = {}
    for r in got:
        by.setdefault(r.text_sha256, []).append(r)
    groups = sorted((len(g), g[0].keep_id, sum(r.kept for r in g)) for g in by.values() if g[0].keep_id)
    assert groups == [(1, 3, 1), (1, 7, 1), (2, 2, 1), (2, 5, 1), (3, 6, 1)]
    assert all(r.group_size == len(g) for g in by.values() for r in g)
    assert by[hashlib.sha256(b"lone").hexdigest()][0].kept


def plain_components(rows):
    sets = []
    for _, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    label = [i for i, _ in rows]
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, label))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    rows = [(1, None), (2, ""), (3, " \t "), (4, "two words"), (5, "TWO  words"), (6, "a b c d e")]
    for base in range(12):
        words = prose(rng, rng.choice([12, 60, 300])).split()
        for copy in range(6):
            edited = list(words)
            for _ in range(rng.randint(0, len(words) // 40 + 1)):
                edited[rng.randrange(len(edited))] = "edit" + str(rng.randrange(99))
            rows.append((100 + 10 * base + copy, " ".join(edited)))
    got = jaccard.near_duplicates(table(spark, rows)).collect()
    assert sorted(map(tuple, got)) == plain_components(rows)


@pytest.mark.parametrize("block", [1024, 7])
def test_similar_sets_meet_in_a_bucket_of_strangers(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    rng = np.random.default_rng(1)
    marks = rng.integers(0, 1 << 16, (60, jaccard.BANDS * jaccard.ROWS)).astype("<u2")
    for k in range(0, 30, 3):  # three of a kind that share no other key
        marks[k:k + 3] = marks[k]
        for j in range(3):
            marks[k + j, jaccard.ROWS + j::jaccard.ROWS] = rng.integers(0, 1 << 16, jaccard.BANDS - 1)
    marks[:, :jaccard.ROWS] = 7  # the one key that all share
    # Two of a kind agree in half of their places.
    monkeypatch.setattr(jaccard, "LEAST_AGREEMENT", 0.45)
    sets = spark.createDataFrame([(i, bytearray(m.tobytes())) for i, m in enumerate(marks)], "set_key long, signature binary")
    got = {r.node: r.component for r in jaccard.candidate_groups(sets).collect()}
    assert [got.get(i, i) for i in range(60)] == [i - i % 3 if i < 30 else i for i in range(60)]


def test_blocks_of_a_group_lose_no_link():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 1 << 60, 60).astype(np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(base, rng.integers(42, 60), replace=False), rng.integers(0, 1 << 60, 5).astype(np.uint64)])) for _ in range(90)]
    whole = jaccard.linked_groups(sets)
    label = list(range(90))
    for part, split in ((range(45), 0), (range(45, 90), 0), (range(90), 45)):
        for i, leader in zip(part, jaccard.linked_groups([sets[i] for i in part], split)):
            low, high = sorted((label[i], label[part[leader]]))
            label = [low if x == high else x for x in label]
    assert label == whole.tolist()


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 90: 90, 95: 90, 100: 90}


@pytest.mark.parametrize("length", [40, 41])
def test_repeated_strings_match_a_plain_version(spark, length):
    rng = random.Random(length)
    passage, other = prose(rng, 30), prose(rng, 12)
    texts = [None, "", "short", "aaaa" * 60, passage, passage, prose(rng, 9) + passage[10:90] + prose(rng, 9), other + "é" + other,
             passage[50:130] + other, "abcabc" * 30, prose(rng, 50)]
    data = [(t or "").encode() for t in texts]
    counts = {}
    for d in data:
        for k in range(len(d) - length + 1):
            counts[d[k:k + length]] = counts.get(d[k:k + length], 0) + 1
    want = []
    for i, d in enumerate(data):
        gone = [False] * len(d)
        for k in range(len(d) - length + 1):
            if counts[d[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        want.append((i, len(d), sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)), hashlib.sha256(kept).hexdigest(), kept))
    got = repeats.without_repeats(table(spark, enumerate(texts)), length).collect()
    assert sorted((*r[:5], bytes(r[5])) for r in got) == want


def test_empty_tables(spark):
    none = table(spark, [])
    assert exact_duplicates(none).count() == jaccard.near_duplicates(none).count() == repeats.without_repeats(none).count() == 0
