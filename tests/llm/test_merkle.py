"""The Merkle manifest equals a plain recursive tree, and finds every changed row."""

import hashlib

import pytest
from pyspark.sql import functions as F

from quarry.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes, arity):
    """(root, siblings of every node as one text) of a list of digests."""
    beside = [""] * len(nodes)
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + arity, len(nodes))) for i in range(0, len(nodes), arity)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    beside[leaf] += "".join(nodes[j] for j in run if j != k)
        nodes = [h(*[nodes[k] for k in run]) for run in runs]
        under = [sum((under[k] for k in run), []) for run in runs]
    return nodes[0], beside


def plain_manifest(rows, arity=2):
    """{doc_id: (leaf, subroot, root, siblings)} with unique ids."""
    def leaf(r):
        return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in r])

    groups = {}
    for r in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(r[2], []).append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf(r) for r in groups[g]], arity) for g in order}
    root, above = plain_tree([trees[g][0] for g in order], arity)
    return {r[0]: (leaf(r), trees[g][0], root, trees[g][1][i] + above[k])
            for k, g in enumerate(order) for i, r in enumerate(groups[g])}


ROWS = [(i, None if i % 9 == 0 else f"s{i % 4}", {0: None, 1: "é", 2: "z", 3: ""}.get(i % 11, "en"), None if i % 13 == 0 else i,
         None if i % 8 == 0 else "ü\n" * (i % 5)) for i in range(101)]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("arity", [2, 3])
@pytest.mark.parametrize("count", [1, 2, 12, 101])
def test_equals_a_plain_tree(spark, arity, count):
    rows = ROWS[:count]
    docs = spark.createDataFrame(rows, SCHEMA).select("*", merkle.row_digest(*[F.col(c) for c in merkle.DOCUMENT_COLUMNS]).alias("leaf"))
    proofs = merkle.manifest(docs, "lang", ["doc_id"], arity=arity)
    got = {r.doc_id: tuple(r)[1:] for r in proofs.select("doc_id", "leaf", "subroot", "root", merkle.siblings_of(F.col("path"))).collect()}
    assert got == plain_manifest(rows, arity)
    assert proofs.where(merkle.folded(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0


def test_finds_exactly_the_changed_rows(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).withColumn("seen", F.when(F.col("doc_id") % 10 == 3, F.lit("other")).otherwise(F.col("text")))
    got = merkle.checked_manifest(docs, {"text": "seen"}).collect()
    assert {r.doc_id for r in got if not r.verified} == {i for i in range(101) if i % 10 == 3}
    assert len({r.root for r in got}) == 1 and all((r.folded_root == r.root) == r.verified for r in got)


def test_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "s", "en", 1, "a")] * 3 + [(None, None, None, None, None)] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    named = docs.select("*", *[F.lit("x").alias(c) for c in ("leaf", "path", "root", "tree", "index", "size", "node", "row", "_at", "before")])
    got = merkle.checked_manifest(named, {}).collect()
    assert len(got) == 5 and all(r.verified for r in got) and len({r.subroot for r in got}) == 2


def test_empty_table(spark):
    assert merkle.checked_manifest(spark.createDataFrame([], SCHEMA), {}).collect() == []
