"""Finds benchmark items inside documents, also when a few words were changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import stored, text_of

#: Words of a shingle, and the least weighted similarity that counts as a leak.
WIDTH = 5
SIMILARITY = 0.75


def words_of(text: Column) -> Column:
    """The lower-cased runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def shingles(words: Column, width: int = WIDTH) -> Column:
    """Hashes of every ``width`` words in a row; of all words where there are fewer."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, F.lit(width))))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two lists of shingles in which every shingle weighs as often as it occurs."""
    shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda total, s: total + F.least(
        F.size(F.filter(a, lambda x: x == s)), F.size(F.filter(b, lambda x: x == s))))
    return shared / (F.size(a) + F.size(b) - shared)


def telling_shingles(parts: DataFrame, hits: DataFrame) -> DataFrame:
    """``item, shingle``: for each item the shingles that are rarest in the documents.

    A window as similar as ``SIMILARITY`` holds at least that share of the item's shingles.  With one
    more shingle than it may lack, at least one of them is in every such window."""
    seen = hits.groupBy("shingle").agg(F.count(F.lit(1)).alias("seen"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy("seen", "shingle", "offset"))
    lacking = F.col("n") - F.ceil(F.col("n") * SIMILARITY)
    return (parts.join(seen, "shingle", "left").withColumn("seen", F.coalesce("seen", F.lit(0))).withColumn("rank", rank)
            .where(F.col("rank") <= lacking + 1).select("item", "shingle").distinct())


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, item_id, similarity, first_word, n_words, text_hash`` for every item that a document holds.

    A document can hold an item only if it has one of the item's ``telling_shingles``.  For such a
    pair, a window of the item's length is laid wherever the two share a shingle, and all
    windows are compared by their weighted shingles.  A pair of document and item is returned
    once, with its best window.

    ``benchmark`` has ``item_id`` and ``text``.  Texts without words hold nothing and are held by
    nothing.  Equal rows give one result; ``text_hash`` (xxhash64) tells rows with equal ids apart.
    Null ids are kept, and other columns are ignored."""
    rows = (docs.select(F.col(f"`{id_col}`").alias("_id"), text_of(text_col).alias("_text"))
            .withColumn("_hash", F.xxhash64("_text")).withColumn("doc", F.xxhash64("_id", "_hash")))
    items = benchmark.select("item_id", words_of(text_of("text")).alias("words")).where(F.size("words") > 0).distinct()
    items = stored(items.withColumn("item", F.xxhash64("item_id", "words")), "benchmark-items")
    parts = stored(items.select("item", F.size("words").alias("length"), F.size(shingles(F.col("words"))).alias("n"),
                                F.posexplode(shingles(F.col("words"))).alias("offset", "shingle")), "benchmark-shingles")

    seen = rows.select("doc", words_of(F.col("_text")).alias("words")).where(F.size("words") > 0)
    # An item of fewer than WIDTH words is one shingle of its own length.
    short = [r["length"] for r in parts.where(F.col("length") < WIDTH).select("length").distinct().collect()]
    placed = [seen.select("doc", F.posexplode(shingles(F.col("words"), width)).alias("place", "shingle")) for width in (WIDTH, *short)]
    hits = stored(reduce(DataFrame.unionByName, placed)
                  .join(parts.select("shingle").distinct(), "shingle", "left_semi"), "benchmark-hits")
    near = stored(hits.join(telling_shingles(parts, hits), "shingle").select("doc", "item").distinct(), "benchmark-pairs")
    windows = (near.join(parts, "item").join(hits, ["doc", "shingle"])
               .select("doc", "item", F.greatest(F.col("place") - F.col("offset"), F.lit(0)).alias("first"), "length").distinct())
    wanted = stored(windows.groupBy("doc").agg(F.collect_list(F.struct("item", "first", "length")).alias("at")), "benchmark-windows")
    laid = (rows.join(wanted, "doc").dropDuplicates(["doc"])
            .select("_id", "_hash", words_of(F.col("_text")).alias("all"), "at").select("_id", "_hash", "all", F.explode("at").alias("w"))
            .select("_id", "_hash", "w.item", "w.first", F.slice("all", F.col("w.first") + 1, F.col("w.length")).alias("words")))
    compared = (laid.join(items.select("item", "item_id", F.col("words").alias("item_words")), "item")
                .withColumn("similarity", weighted_similarity(shingles(F.col("words")), shingles(F.col("item_words"))))
                .where(F.col("similarity") >= SIMILARITY))
    best = F.max(F.struct("similarity", (-F.col("first")).alias("back"), F.size("words").alias("n_words"))).alias("best")
    return compared.groupBy("_id", "_hash", "item_id").agg(best).select(
        F.col("_id").alias(id_col), "item_id", "best.similarity", (-F.col("best.back")).alias("first_word"), "best.n_words", F.col("_hash").alias("text_hash"))
