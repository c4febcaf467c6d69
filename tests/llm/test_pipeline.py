"""Every stage of the corpus pipeline on small made-up tables with odd rows, and on empty ones."""

import random

import pytest

import corpus_pipeline as pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, score string, _text string, mix_slot int, shard int"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """300 documents, a third of them junk; near copies, a benchmark passage, nulls and a repeated row."""
    rng, folder = random.Random(6), str(tmp_path_factory.mktemp("corpus"))
    texts = [prose(rng, 80) if i % 3 else " ".join(w.upper() + "!!" for w in prose(rng, 80).split()) for i in range(300)]
    item = prose(rng, 40)
    texts[100] = texts[1] + " a few more words"
    texts[200] = f"{prose(rng, 50)} {item} {prose(rng, 50)}"
    rows = [(i, t, "en", "web" if i % 5 else None, len(t), "mine", "mine", 7, 7) for i, t in enumerate(texts)]
    rows += [rows[2], (None, None, None, None, None, None, None, None, None), (400, "", "en", "web", 0, "mine", "mine", 7, 7)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_drop_what_they_are_for_and_nothing_else(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    good = pipeline.good_quality(spark, docs, tables)
    ids = {r.doc_id for r in good.collect()}
    assert good.columns == docs.columns and {r.score for r in good.collect()} <= {"mine", None}
    assert {i for i in range(300) if i % 3} <= ids and len([i for i in range(0, 300, 3) if i in ids]) <= 2

    single = pipeline.one_of_each(spark, docs, tables)
    left = sorted(r.doc_id for r in single.where("doc_id is not null").collect())
    assert left == [*(i for i in range(300) if i != 100), 400] and single.columns == docs.columns

    clean = pipeline.no_benchmark(spark, docs, tables)
    assert clean.count() == docs.count() - 1 and clean.where("doc_id = 200").isEmpty()

    mix = pipeline.mixed_sources(spark, docs, tables)
    assert mix.columns == [*(c for c in docs.columns if c != "mix_slot"), "mix_slot", "mix_offset"]
    assert sorted(str(r.doc_id) for r in mix.collect()) == sorted(str(r.doc_id) for r in docs.collect())
    assert pipeline.sharded(spark, docs, tables).count() == docs.count()


def test_shards_hold_their_documents_in_the_order_of_the_mix(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id is not null").dropDuplicates(["doc_id"])
    mix = pipeline.mixed_sources(spark, docs, tables)
    places = {r.doc_id: (r.mix_slot, r.mix_offset) for r in mix.collect()}
    shards = {}
    for r in pipeline.sharded(spark, mix, tables).orderBy("shard", "slot").collect():
        shards.setdefault(r.shard, []).append(r.doc_id)
    assert all(ids == sorted(ids, key=places.get) for ids in shards.values())
    assert any(ids != sorted(ids) for ids in shards.values())


def test_empty_documents_pass_every_stage(spark, tables):
    none = spark.read.parquet(f"{tables}/documents.parquet").where("false")
    for _, stage in pipeline.STAGES:
        assert stage(spark, none, tables).count() == 0


def test_labels_of_one_class_reject_nothing(spark, tables, tmp_path):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert pipeline.good_quality(spark, docs, str(tmp_path)).count() == docs.count()
