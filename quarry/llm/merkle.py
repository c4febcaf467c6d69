"""A Merkle tree over the rows of a table, so that every row can be checked on its own.

The tree's root stands for the whole table: any change of a row changes it.  A row's path
holds the digests beside it on the way up, from which the root can be computed again
without any other row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import stored
from quarry.operators.positions import with_positions

PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts put together."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column) -> Column:
    """The leaf of a row: every value with its UTF-8 length in front, null as ``-``.

    The lengths keep values from running into each other, so different rows have different leaves."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests beside its path."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["before"], node, beside["after"]))


def siblings_of(path: Column) -> Column:
    """All digests beside a path as one text, level by level from the leaf, left to right."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), "")


def climb(nodes: DataFrame, arity: int = 2) -> DataFrame:
    """Builds the trees over ``nodes`` and returns each node with its tree's ``root`` and its ``path``.

    ``nodes`` has the columns ``tree``, ``index`` (0 to size - 1 in each tree), ``size`` and ``node``
    (the digest); others are kept.  On every level, ``arity`` consecutive nodes become the digest of
    their digests; the last run may be shorter.  A node finds the others of its run by an equijoin of
    the level with itself on their computed index: index XOR 1 in binary trees, else the other slots
    of the run.  The node in slot 0 then emits the parent.  Paths are handed down again from the root
    by joins of every level with its parents.  All keys are (tree, index) pairs, so a tree with most
    of the rows is spread evenly."""
    levels = []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    level = nodes
    while largest > 1:
        slot = F.col("index") % arity
        linked = level.where("size > 1")
        others = linked.select(F.col("tree").alias("_tree"), F.col("index").alias("_index"), F.col("node").alias("_node"))
        for offset in range(1, arity):
            beside = F.col("index").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("index") - slot + (slot + offset) % arity
            linked = (linked.withColumn("_beside", beside)
                      .join(others, (F.col("tree") == F.col("_tree")) & (F.col("_beside") == F.col("_index")), "left")
                      .withColumn(f"_other{offset}", F.coalesce("_node", F.lit("")))
                      .drop("_tree", "_index", "_node", "_beside"))
        # Offset o lies in slot (slot + o) mod arity: to the right while it does not wrap round.
        right = [F.when(slot + o < arity, F.col(f"_other{o}")).otherwise(F.lit("")) for o in range(1, arity)]
        left = [F.when(slot + o >= arity, F.col(f"_other{o}")).otherwise(F.lit("")) for o in range(1, arity)]
        linked = stored(linked.select(*level.columns, F.concat(*left).alias("before"), F.concat(*right).alias("after")), "merkle-level")
        levels.append((level, linked))
        level = linked.where(slot == 0).select(
            "tree", F.floor(F.col("index") / arity).alias("index"), F.ceil(F.col("size") / arity).alias("size"),
            digest(F.col("node"), F.col("after")).alias("node"))
        largest = -(-largest // arity)

    def finished(of: DataFrame) -> DataFrame:
        return of.where("size = 1").select("*", F.col("node").alias("root"), F.array().cast(PATH).alias("path"))

    known = finished(level)
    for level, linked in reversed(levels):
        above = known.select(F.col("tree").alias("_tree"), F.col("index").alias("_index"), "root", F.col("path").alias("_path"))
        path = F.concat(F.array(F.struct("before", "after")), F.col("_path"))
        known = (linked.join(above, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("index") / arity) == F.col("_index")))
                 .select(*level.columns, "root", path.alias("path")).unionByName(finished(level)))
    return known


def manifest(rows: DataFrame, group: str, order: Sequence[str], leaf: str = "leaf", arity: int = 2) -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root`` of the table, and their ``path`` to it.

    Each value of ``group`` (null is one too) has a tree over its rows in ``order``; the subroots in
    order of ``group``, null first, are the leaves of the tree above.  Rows that tie in ``order`` follow
    their leaves, so the input's order never matters; repeated rows have a leaf each.  A single row is
    its own root and has an empty path.  An empty table gives an empty result.  Columns of ``rows``
    called ``subroot``, ``root`` or ``path`` are replaced."""
    rows = rows.drop("subroot", "root", "path")
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.col(f"`{group}`").alias("_group"),
                         *[F.col(f"`{c}`").alias(f"_order{i}") for i, c in enumerate(order)], F.col(f"`{leaf}`").alias("node"))
    placed = with_positions(packed, ["_group", *[f"_order{i}" for i in range(len(order))], "node"], "_at")
    groups = stored(with_positions(placed.groupBy("_group").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("size")),
                                   ["_group"], "tree", "_groups"), "merkle-groups").withColumnRenamed("_group", "_g")
    leaves = (placed.join(groups, F.col("_group").eqNullSafe(F.col("_g")))
              .select("tree", (F.col("_at") - F.col("_first")).alias("index"), "size", "node", "row"))
    inside = stored(climb(leaves, arity).withColumnRenamed("root", "subroot"), "merkle-groups-paths")
    tops = inside.where("index = 0").join(groups.select(F.col("tree").alias("_t"), "_groups"), F.col("tree") == F.col("_t")).select(
        F.lit(0).alias("tree"), (F.col("tree") - 1).alias("index"), F.col("_groups").alias("size"), F.col("subroot").alias("node"))
    above = climb(tops, arity).select((F.col("index") + 1).alias("_t"), "root", F.col("path").alias("_above"))
    return (inside.join(above, F.col("tree") == F.col("_t"))
            .select("row.*", "subroot", "root", F.concat("path", "_above").alias("path")))


DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def checked_manifest(docs: DataFrame, received: Mapping[str, str]) -> DataFrame:
    """The manifest of a document table, and whether each row, as received, still proves the root.

    ``received`` names, for columns that may have changed since, the column that holds what arrived.
    Returns ``doc_id, leaf, subroot, root, proof_sha256`` (of the digests beside the path),
    ``folded_root`` (from the received row) and ``verified``."""
    def leaf(names: Sequence[str]) -> Column:
        return row_digest(*[F.col(f"`{c}`") for c in names])

    rows = docs.select("doc_id", "lang", leaf(DOCUMENT_COLUMNS).alias("leaf"),
                       leaf([received.get(c, c) for c in DOCUMENT_COLUMNS]).alias("received"))
    proofs = manifest(rows, "lang", ["doc_id"])
    return (proofs.select("*", folded(F.col("received"), F.col("path")).alias("folded_root"))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings_of(F.col("path")), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
