"""The text operators as jobs over the ``documents``, ``pages``, ``benchmark``, ``labels`` and
``conversations`` tables.  Each job takes a session and a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, decontamination, exact, extraction, jaccard, mixing, privacy, quality, repeats, sharding, whitening
from quarry.llm.common import table


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact.exact_duplicates(table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix of the sources at tempered weights."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source")
    return mixing.mixed(docs, mixing.tempered_weights(docs), ["doc_id"])


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    return sharding.shard_by_size(table(spark, tables_dir, "documents"), shards=16)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract_main_text(table(spark, tables_dir, "pages"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels.

    The other quarter (``held_out``) is left for measuring the scores."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    model = quality.train(docs, table(spark, tables_dir, "labels").where(~held_out))
    return (quality.scored(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = privacy.find_personal_data(table(spark, tables_dir, "documents"))
    counts = [F.size(F.array_remove(F.transform("base", lambda s: s["kind"] != kind), True)).cast("long").alias(f"n_{kind}")
              for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(privacy.span_list(F.col("base")), 256).alias("base_sha256"),
                        privacy.span_list(F.concat("base", "terms")).alias("spans"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without strings of 400 bytes that occur elsewhere too."""
    return repeats.without_repeats(table(spark, tables_dir, "documents"), length=400).drop("kept")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return jaccard.near_duplicates(table(spark, tables_dir, "documents"))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ids = table(spark, tables_dir, "documents").select("doc_id", bpe.encoded(F.col("text")).alias("ids"))
    both = ids.select("doc_id", "ids", bpe.decoded(F.col("ids")).alias("decoded"))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the first 16 whitened components, with what each component explains."""
    vectors = whitening.usable(table(spark, tables_dir, "embeddings"), "embedding").select("vec_id", whitening.steps(F.col("embedding")).alias("x"))
    fitted, error = whitening.fit(vectors, "x")
    explained = F.array(*[F.lit(float(e)) for e in fitted.explained[:16]]).cast("array<double>")
    return whitening.whiten(vectors, fitted, "vec_id", "x").select(
        "vec_id", "component", F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("component") - 1).alias("explained"), F.lit(error).alias("identity_error"))
