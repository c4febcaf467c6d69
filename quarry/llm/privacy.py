"""Finds personal data, and the words that give it away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import stored, text_of

# Possessive repeats and the look-behinds find the same matches as plain greedy repeats, in linear time.
LOCAL = r"[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
WORD = r"[\p{L}\p{N}']+"
EDGE = r"[\p{L}\p{N}']"

#: Words around a mention that can give it away.
NEAR = 8
#: A word is sensitive if it occurs in at least MIN_CONTEXTS different texts beside the same value and
#: the value accompanies at least DISCLOSURE of all texts that hold the word.
MIN_CONTEXTS = 3
DISCLOSURE = 0.8
#: Numbers that stand for a text when texts are compared.
SKETCH = 24


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    figures = F.transform(F.split(F.reverse(number), ""), lambda d: d.try_cast("int"))
    doubled = F.transform(figures, lambda d, i: F.when(i % 2 == 1, F.when(d > 4, d * 2 - 9).otherwise(d * 2)).otherwise(d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3)
                        & (F.right(F.concat(F.lit("00"), part), F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return F.length(digits(match)).between(16, 19) & passes_luhn(digits(match))
    if kind == "phone":
        return F.length(digits(match)).between(8, 15)
    return F.lit(True)


def spans(text: Column, pattern: str | Column, kind: str) -> Column:
    """array<struct<kind, start, end, value>> of all matches of ``pattern``, in code points.

    The texts between the matches give their places: each match starts where the lengths of all
    earlier texts and matches end."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        found = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))
    return F.when(F.size(matches) > 0, F.aggregate(F.slice(pairs, F.lit(1), F.size(matches)), start, step, lambda s: s["found"])
                  ).otherwise(start["found"])


def base_spans(text: Column) -> Column:
    """Valid emails, ip addresses, card and phone numbers of a text: by kind, then start."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    digit, gates = F.regexp_like(text, F.lit("[0-9]")), {"email": F.instr(text, "@") > 0, "phone": F.instr(text, "+") > 0}

    def of_kind(kind: str, pattern: str) -> Column:
        return F.when(gates.get(kind, digit), F.filter(spans(text, pattern, kind), lambda s: valid(kind, s["value"]))).otherwise(none)
    return F.concat(of_kind("email", EMAIL), of_kind("ip", IP), of_kind("card", CARD), of_kind("phone", PHONE))


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def without_spans(text: Column, found: Column) -> Column:
    """``text`` with blanks in place of every span, so that all other places stay the same."""
    return F.aggregate(found, text, lambda t, s: F.overlay(t, F.repeat(F.lit(" "), s["end"] - s["start"]), s["start"] + 1, s["end"] - s["start"]))


def sketches(docs: DataFrame) -> DataFrame:
    """``doc, sketch``: two texts agree in about as many of the ``SKETCH`` numbers as they share words."""
    hashed = docs.select("doc", F.transform(F.array_distinct(words_of(F.col("_text"))), lambda w: F.xxhash64(w)).alias("hashes")).dropDuplicates(["doc"])
    return hashed.select("doc", F.array(*[F.array_min(F.transform("hashes", lambda h, k=k: F.xxhash64(h, F.lit(k)))) for k in range(SKETCH)]).alias("sketch"))


def disclosing_words(docs: DataFrame) -> DataFrame:
    """Words that give a protected value away, as ``word, value, disclosure``.

    ``docs`` has ``_id, _hash, _text, _base``.  For every value found in the texts, the words within
    ``NEAR`` words of its mentions are counted, except those inside protected values.  ``disclosure`` is the
    share of all texts with the word in which it stands beside the value: the conditional probability
    of the value given the word.  At least ``MIN_CONTEXTS`` of these texts must differ in most of
    their words, so copies of one text, edited ones included, count once."""
    docs = docs.withColumn("doc", F.xxhash64("_id", "_hash"))
    mentions = (docs.where(F.size("_base") > 0).select("doc", "_base", without_spans(F.col("_text"), F.col("_base")).alias("_text"))
                .select("doc", "_text", F.explode("_base").alias("m"))
                .select("doc", F.col("m.value").alias("value"),
                        F.substring(F.col("_text"), F.greatest(F.col("m.start") - 199, F.lit(1)), F.least(F.col("m.start"), F.lit(200))).alias("left"),
                        F.substring(F.col("_text"), F.col("m.end") + 1, F.lit(200)).alias("right")))
    before, after = words_of(F.col("left")), words_of(F.col("right"))
    around = mentions.select("doc", "value", F.concat(
        F.slice(before, F.greatest(F.size(before) - NEAR + 1, F.lit(1)), F.lit(NEAR)), F.slice(after, 1, NEAR)).alias("words"))
    beside = stored(around.select("doc", "value", F.explode(F.array_distinct("words")).alias("word")).distinct(), "privacy-beside")
    pairs = stored(beside.groupBy("word", "value").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= MIN_CONTEXTS), "privacy-pairs")
    held = (docs.select(F.explode(F.array_distinct(words_of(F.col("_text")))).alias("word"))
            .join(pairs.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("texts")))
    told = stored(pairs.join(held, "word").withColumn("disclosure", F.col("together") / F.col("texts"))
                  .where(F.col("disclosure") >= DISCLOSURE).select("word", "value", "disclosure"), "privacy-told")

    left = beside.join(told.select("word", "value"), ["word", "value"])
    left = stored(left.join(sketches(docs.join(left.select("doc").distinct(), "doc", "left_semi")), "doc").select("word", "value", "sketch"), "privacy-sketches")
    # Each round takes one text of every pair and drops all that are like it.
    for _ in range(MIN_CONTEXTS - 1):
        first = left.groupBy("word", "value").agg(F.min("sketch").alias("first"))
        same = F.size(F.filter(F.zip_with("sketch", "first", lambda x, y: x == y), lambda equal: equal))
        left = left.join(first, ["word", "value"]).where(same * 2 < SKETCH).drop("first")
    return told.join(left.select("word", "value").distinct(), ["word", "value"], "left_semi")


def redact(text: Column, found: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(state: Column, s: Column) -> Column:
        added = F.when(s["start"] >= state["at"], F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("<"), s["kind"], F.lit(">")))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], F.coalesce(added, F.lit(""))).alias("out"))
    return F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's personal data: ``id, base, terms, redacted``.

    ``base`` holds the spans of emails, ip addresses, card and phone numbers.  ``terms`` holds
    the spans of words that the whole corpus shows to give such a value away (see
    ``disclosing_words``); they are found in every text, also where the value itself is absent.
    ``redacted`` is the text with all spans replaced by their kinds.  Spans count code points
    from 0, end exclusive.  Null counts as the empty text, which has no spans; repeated rows
    are returned as often as they occur, and other columns are ignored."""
    rows = docs.select(F.col(f"`{id_col}`").alias("_id"), text_of(text_col).alias("_text"))
    rows = rows.withColumn("_hash", F.xxhash64("_text")).withColumn("_base", base_spans(F.col("_text")))
    told = stored(disclosing_words(rows).select("word").distinct(), "privacy-words")
    hits = (rows.select("_id", "_hash", F.explode(F.array_distinct(words_of(F.col("_text")))).alias("word")).join(told, "word", "left_semi")
            .groupBy("_id", "_hash").agg(F.array_join(F.sort_array(F.collect_set("word")), "|").alias("_words")))
    hits = stored(hits, "privacy-hits").select(F.col("_id").alias("_i"), F.col("_hash").alias("_h"), "_words")
    pattern = F.concat(F.lit(f"(?iu)(?<!{EDGE})(?:"), F.col("_words"), F.lit(f")(?!{EDGE})"))
    terms = F.when(F.col("_words").isNotNull(), spans(F.col("_text"), pattern, "term")).otherwise(
        F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>"))
    return (rows.join(hits, F.col("_id").eqNullSafe(F.col("_i")) & (F.col("_hash") == F.col("_h")), "left")
            .withColumn("_terms", terms)
            .select(F.col("_id").alias(id_col), F.col("_base").alias("base"), F.col("_terms").alias("terms"),
                    redact(F.col("_text"), F.concat("_base", "_terms")).alias("redacted")))


def span_list(found: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
