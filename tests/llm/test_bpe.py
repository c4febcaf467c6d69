"""Encoding and decoding equal the tokenizers library, token by token."""

import json
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import bpe


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_FILE))


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(bpe.definition(None))


def check(spark, library, texts):
    ids = spark.createDataFrame(list(enumerate(texts)), "at long, text string").select("at", "text", bpe.encoded(F.col("text")).alias("ids"))
    for row in ids.select("*", bpe.decoded(F.col("ids")).alias("decoded")).collect():
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == want, row.text
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_odd_texts(spark, library):
    check(spark, library, [
        None, "", " ", "\n\t ", "Hello, World's  best 1234 café CAFÉ", "a\x0bb\x0cc\x1cd\x85e f g　h", "ΣΑΣ İstanbul ß ẞ ǅ",
        "<|endoftext|>", "x<|startoftext|><|endoftext|>y <|endoftext|", "́ ́a", "日本語のテキスト 🙂🙃", "a" * 70, "ab" * 300, "\x00\x01", "it's'll've'd'",
        "각 각", "½ ² ٣ Ⅷ", " lead and trail ", "ệ ệ", "<<<>>>===!!!???..." * 5])


def test_random_texts(spark, library):
    dice = random.Random(1)
    letters = "aaabcdeehilnorstu'  \n.,19éÉßñΣ́​ 🙂<|>"
    check(spark, library, ["".join(dice.choices(letters, k=dice.randint(1, 60))) for _ in range(3000)])


def test_given_texts(spark, library, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    check(spark, library, [r.text for r in docs.select("text").collect()])


def test_every_pair_of_letters_runs_and_every_token(library, vocabulary):
    """The trie walk on words made of few letters, where merges overlap most, and on all tokens."""
    dice = random.Random(2)
    words = {"".join(dice.choices(few, k=dice.randint(1, 14))) for few in ("ae", "ins", "the", "oxz", "!?", "==-") for _ in range(4000)}
    words |= {t.removesuffix("</w>") for t in vocabulary.ids if t.isascii()}
    words = {w for w in words if [p for p, _ in vocabulary.split_words(w)] == [w] and w == vocabulary.normalize(w)}
    encoded = vocabulary.encode_words(words)
    assert len(words) > 30000
    assert {w: encoded[w] for w in words} == {w: library.encode(w, add_special_tokens=False).ids for w in words}


def test_unknown_ids_and_null(spark):
    rows = spark.createDataFrame([(1, [0, None, -1, 99999999, 1]), (2, None), (3, [])], "at int, ids array<int>")
    got = {r.at: r.text for r in rows.select("at", bpe.decoded(F.col("ids")).alias("text")).collect()}
    assert got == {1: '! "', 2: "", 3: ""}


def test_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(bpe.encoded(F.col("text"))).collect() == []


def test_other_kinds_of_files_are_refused():
    content = json.loads(bpe.definition(None))
    content["model"]["end_of_word_suffix"] = None
    with pytest.raises(ValueError):
        bpe.Vocabulary(json.dumps(content))
