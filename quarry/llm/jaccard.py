"""Links documents whose word shingles overlap: a Jaccard join that opens only promising groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import stored, text_of
from quarry.llm.components import components
from quarry.llm.hashing import Pieces, mix

#: Words of a shingle, and the least similarity of a link in hundredths.
WIDTH = 5
PERCENT = 75
#: A signature has BANDS keys of ROWS minimum hashes.  Two texts at the least similarity share no key
#: with probability (1 - 0.75 ** ROWS) ** BANDS, about 3 in 10 million.
BANDS, ROWS = 40, 4
MULTIPLIERS = np.random.default_rng(8).integers(0, 1 << 63, (BANDS * ROWS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Pairs whose signatures agree in fewer places cannot be a link (five standard deviations).
LEAST_AGREEMENT = 0.58
#: Larger groups are cut into blocks of about this many sets; each task compares two blocks.
BLOCK = 1024
#: Sets that share a row of the token-group matrix.
GROUP = 32


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A-Z are lower-cased; words are runs without space, tab, line feed, vertical tab, form feed or
    carriage return.  A text of fewer than ``WIDTH`` words has one shingle, all its words; a text
    without words has none."""
    data = [(t or "").encode("utf-8", "replace") for t in texts]
    ends = np.cumsum([len(d) + 1 for d in data])
    joined = np.frombuffer(b"\n".join(data) + b"\n", np.uint8)
    joined = np.where((joined >= 65) & (joined <= 90), joined + 32, joined).astype(np.uint8)
    inside = np.concatenate([[False], ~((joined == 32) | ((joined >= 9) & (joined <= 13))), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    words = Pieces(joined).hash(starts, stops)
    first = np.searchsorted(starts, np.concatenate([[0], ends]))

    def chained(columns: list[np.ndarray]) -> np.ndarray:
        total = np.zeros_like(columns[0])
        for column in columns:
            total = mix(total * np.uint64(0x2545F4914F6CDD1D) + column)
        return total

    runs = chained([words[k:len(words) - WIDTH + 1 + k] for k in range(WIDTH)]) if len(words) >= WIDTH else words[:0]
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= WIDTH:
            sets.append(np.unique(runs[a:b - WIDTH + 1]))
        else:
            sets.append(chained([words[k:k + 1] for k in range(a, b)]) if b > a else words[:0])
    return sets


def signature(shingles: np.ndarray) -> bytes:
    """16 bits of each minimum hash of a set."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 4096):
        least = np.minimum(least, (MULTIPLIERS * shingles[None, k:k + 4096]).min(axis=1))
    return (mix(least) & np.uint64(0xFFFF)).astype("<u2").tobytes()


def pieces_of(batch: pa.RecordBatch, column: str, limit: int = 1 << 22) -> Iterator[tuple[int, list[str | None]]]:
    """(first row, texts) of runs of rows with about ``limit`` characters."""
    texts, start, size = batch.column(column).to_pylist(), 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= limit:
            yield start, texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]


def described(rows: DataFrame) -> DataFrame:
    """``_id, _hash, n_shingles, set_key, signature`` of every row (``_id, _hash, _text``)."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in pieces_of(batch, "_text"):
                sets = shingle_sets(texts)
                part = batch.slice(start, len(texts))
                keys = [int(mix(s * np.uint64(3) + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64)) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()),
                     pa.array([signature(s) if len(s) else None for s in sets], pa.binary())],
                    names=["_id", "_hash", "n_shingles", "set_key", "signature"])
    kind = rows.schema["_id"].dataType.simpleString()
    return rows.select("_id", "_hash", "_text").mapInArrow(
        describe, f"_id {kind}, _hash long, n_shingles long, set_key long, signature binary")


def agreeing(pairs: DataFrame) -> DataFrame:
    """The (a, b) whose signatures ``left`` and ``right`` agree often enough."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, BANDS * ROWS) for c in ("left", "right"))
            good = (left == right).mean(axis=1) >= LEAST_AGREEMENT
            yield batch.select(["a", "b"]).filter(pa.array(good))
    return pairs.select("a", "b", "left", "right").mapInArrow(keep, "a long, b long")


def keyed(sets: DataFrame, *columns: str) -> DataFrame:
    """``set_key``, ``columns`` and ``band``: the ``BANDS`` keys of every set."""
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring("signature", i * 2 * ROWS + 1, F.lit(2 * ROWS))))
    return sets.select("set_key", *columns, F.explode(keys).alias("band"))


def candidate_links(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct sets that may be similar.

    In each band, all sets with the same key are paired with two of them: the first by a hash that is
    the same in all bands, which keeps the pairs of a large group few, and the last by one that
    differs, so that over the bands a member meets several others.  This is linear in the size
    of a bucket, however common its key.  ``missed_links`` adds what the two did not connect."""
    bands = keyed(sets)
    fixed, varied = (F.struct(F.xxhash64(*by).alias("o"), F.col("set_key").alias("k")) for by in (["set_key"], ["set_key", "band"]))
    heads = (bands.groupBy("band").agg(F.min(fixed).alias("first"), F.max(varied).alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("band", F.array("first.k", "last.k").alias("heads")))
    pairs = bands.join(heads, "band").select("set_key", F.explode("heads").alias("head")).where("set_key <> head")
    pairs = pairs.select(F.least("set_key", "head").alias("a"), F.greatest("set_key", "head").alias("b")).distinct()
    left = sets.select(F.col("set_key").alias("a"), F.col("signature").alias("left"))
    right = sets.select(F.col("set_key").alias("b"), F.col("signature").alias("right"))
    return agreeing(pairs.join(left, "a").join(right, "b"))


def missed_links(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Links (a, b) between those ``groups`` (``node, component``) that hold similar sets with a common key.

    Two members of a bucket can be similar to each other and to neither of the sets they were paired
    with.  So where a bucket still holds several groups, its members outside the lowest group are
    compared with all members, block by block.  Each task returns what connects groups, not pairs."""
    placed = sets.join(groups, F.col("set_key") == F.col("node"), "left").withColumn("group", F.coalesce("component", "set_key"))
    bands = keyed(placed, "group")
    # A group is named by its smallest hash, so the lowest name mostly belongs to a large group.
    mixed = stored(bands.groupBy(F.col("band").alias("_band")).agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
                   .select("_band", "low"), "jaccard-mixed")
    members = stored(bands.join(mixed, F.col("band") == F.col("_band")).select("band", "set_key", "group", (F.col("group") != F.col("low")).alias("apart")), "jaccard-mixed")
    blocks = stored(members.groupBy(F.col("band").alias("_band")).agg(
        F.ceil(F.count_if("apart") / BLOCK).cast("int").alias("lefts"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("rights"), F.count(F.lit(1)).alias("n"))
        .where("n > 2"), "jaccard-mixed")
    marked = (members.join(blocks, F.col("band") == F.col("_band")).join(sets.select(F.col("set_key").alias("_key"), "signature"), F.col("set_key") == F.col("_key"))
              .withColumn("left", F.pmod(F.xxhash64("set_key"), "lefts").cast("int")).withColumn("right", F.pmod(F.xxhash64("set_key"), "rights").cast("int")))
    dealt = (marked.where("apart").withColumn("right", F.explode(F.sequence(F.lit(0), F.col("rights") - 1)))
             .unionByName(marked.withColumn("apart", F.lit(False)).withColumn("left", F.explode(F.sequence(F.lit(0), F.col("lefts") - 1))))
             .select("band", "left", "right", "apart", "group", "signature"))

    def connect(part: pd.DataFrame) -> pd.DataFrame:
        names, codes = np.unique(part["group"].to_numpy(), return_inverse=True)
        marks = np.frombuffer(b"".join(part["signature"]), "<u2").reshape(-1, BANDS * ROWS)
        apart, label = part["apart"].to_numpy(), np.arange(len(names))
        others, other_codes = marks[~apart], codes[~apart]
        for mark, code in zip(marks[apart], codes[apart]):
            near = other_codes[(others == mark).mean(axis=1) >= LEAST_AGREEMENT]
            joined = np.unique(label[[code, *near]])
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
        moved = label != np.arange(len(names))
        return pd.DataFrame({"a": names[moved], "b": names[label[moved]]})

    return dealt.groupBy("band", "left", "right").applyInPandas(connect, "a long, b long")


def candidate_groups(sets: DataFrame) -> DataFrame:
    """``node, component``: groups outside which no set has a candidate."""
    groups = stored(components(candidate_links(sets)), "jaccard-groups")
    return components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(missed_links(sets, groups)))


def linked_groups(sets: list[np.ndarray], split: int = 0) -> np.ndarray:
    """For each set the first set that links connect it to.  With ``split``, only the links between the
    first ``split`` sets and the others count.

    Similar sets are put into groups of ``GROUP`` by their smallest hashes.  The union of a group's
    shingles is its row of a token-group matrix, and every set's overlap with that row bounds its
    overlap with each member.  A group is opened only for the sets whose bound reaches
    ``PERCENT`` of their size; they are then compared with each member in full."""
    names, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    coded = np.split(codes, np.cumsum(sizes)[:-1])
    order = sorted(range(split or len(sets)), key=lambda i: coded[i][:3].tolist())
    label = np.arange(len(sets))
    row = np.zeros(len(names), bool)

    def overlap(tokens: np.ndarray, flat: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How many of ``tokens`` each of the sets laid end to end in ``flat`` holds."""
        row[tokens] = True
        marks = np.concatenate([[0], np.cumsum(row[flat])])
        row[tokens] = False
        ends = np.cumsum(lengths)
        return marks[ends] - marks[ends - lengths]

    for k in range(0, len(order), GROUP):
        members = order[k:k + GROUP]
        bound = overlap(np.concatenate([coded[m] for m in members]), codes, sizes)
        queries = split + np.flatnonzero(100 * bound[split:] >= PERCENT * sizes[split:])
        if not len(queries):
            continue
        flat, lengths = np.concatenate([coded[q] for q in queries]), sizes[queries]
        for m in members:
            shared = overlap(coded[m], flat, lengths)
            near = queries[100 * shared >= PERCENT * (lengths + sizes[m] - shared)]
            joined = np.unique(label[[m, *near]])
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    return label


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id, n_shingles, component_id``.

    Two texts are linked when the Jaccard similarity of their distinct ``WIDTH``-word shingles is at
    least ``PERCENT`` hundredths; ``component_id`` is the smallest id that links lead to.  Texts with
    equal sets are linked without comparison.  The others are partitioned into groups of possibly
    similar texts by their minimum hashes; inside each group, ``linked_groups`` finds the links with
    whole sets.  A large group is cut into blocks and every two blocks are compared in a task of
    their own, so no task holds an unbounded group and no link is lost.

    Null and empty texts have no shingles and stand alone, repeated rows too.  A null id counts as
    larger than any other.  Other columns are ignored."""
    rows = docs.select(F.col(f"`{id_col}`").alias("_id"), text_of(text_col).alias("_text")).withColumn("_hash", F.xxhash64("_text"))
    facts = stored(described(rows), "jaccard-sets")
    sets = facts.where("set_key is not null").groupBy("set_key").agg(
        F.first("signature").alias("signature"), F.min(F.struct("_hash", "_id")).alias("text"))
    sets = stored(sets, "jaccard-distinct")
    groups = candidate_groups(sets)
    chosen = groups.join(sets.select("set_key", "text"), F.col("node") == F.col("set_key")).select(
        "set_key", F.col("component").alias("group"), F.col("text._hash").alias("_h"), F.col("text._id").alias("_i"))
    texts = stored(chosen.join(rows, (F.col("_hash") == F.col("_h")) & F.col("_id").eqNullSafe(F.col("_i")))
                   .select("set_key", "group", "_text"), "jaccard-texts")
    found = resolved(texts)
    links = found.where("set_key <> leader").select(F.col("set_key").alias("a"), F.col("leader").alias("b"))
    final = components(links)
    named = facts.join(final, F.col("set_key") == F.col("node"), "left").withColumn("_class", F.coalesce("component", "set_key"))
    named = stored(named.select("_id", "n_shingles", "_class"), "jaccard-named")
    # Stored, so that the join can split the rows of a large class over several tasks.
    least = stored(named.where("_class is not null").groupBy(F.col("_class").alias("_c")).agg(F.min("_id").alias("least")), "jaccard-least")
    return named.join(least, F.col("_class") == F.col("_c"), "left").select(
        F.col("_id").alias(id_col), "n_shingles", F.coalesce("least", "_id").alias("component_id"))


def resolved(texts: DataFrame) -> DataFrame:
    """``set_key, leader``: links that connect the similar sets of every group."""
    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates("set_key").sort_values(["block", "set_key"], ignore_index=True)
        split = int((part["block"] == part["left"]).sum()) if part["left"].iloc[0] != part["right"].iloc[0] else 0
        sets = shingle_sets(part["_text"].tolist())
        leaders = linked_groups(sets, split) if split < len(sets) else np.arange(len(sets))
        return pd.DataFrame({"set_key": part["set_key"], "leader": part["set_key"].to_numpy()[leaders]})

    sizes = texts.groupBy(F.col("group").alias("_g")).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("_blocks"))
    dealt = texts.join(sizes, F.col("group") == F.col("_g")).withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("_blocks")).cast("int"))
    pairs = (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .select("group", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "set_key", "_text"))
    # The rows arrive dealt by group, which would do for the grouping and leave a whole group in one task.
    return pairs.repartition("group", "left", "right").groupBy("group", "left", "right").applyInPandas(compare, "set_key long, leader long")
