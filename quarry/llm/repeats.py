"""Removes every long string of bytes that occurs more than once in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import stored, text_of
from quarry.llm.hashing import Pieces, mix

#: Start offsets of one anchor that are compared as one row.
RUN = 16
PLACE = np.uint64((1 << 31) - 1)


def ranks(data: np.ndarray, length: int) -> tuple[Pieces, np.ndarray]:
    """The rank of every position of ``data`` by its next ``length`` bytes: equal strings, equal ranks."""
    pieces = Pieces(data)
    starts = np.arange(len(data) - length + 1)
    return pieces, pieces.hash(starts, starts + length)


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Positions that stand for all strings of ``length`` bytes: (place, before, count, rank, surroundings).

    Each string is assigned to the position of the least rank by half the length inside it, so
    equal strings choose the same place.  The strings of an anchor start ``before`` bytes ahead
    of it and on the next ``count - 1`` bytes.  ``surroundings`` ranks everything they cover."""
    half = length // 2
    pieces, rank = ranks(data, half)
    places = np.arange(len(rank), dtype=np.uint64)
    least, width, span = (rank & ~PLACE) | places, 1, length - half + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < span:
        least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    chosen = (least & PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    place = chosen[first]
    start, end = np.maximum(0, place - (length - half)), np.minimum(len(data), place + length)
    around = mix(pieces.hash(start, end) + (place - start).astype(np.uint64))
    return place, place - first, np.diff(np.append(first, len(chosen))), rank[place], around


def bytes_of(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def without_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without the bytes that a string of ``length`` bytes covers which also starts elsewhere.

    Returns ``id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row; ``kept`` holds the
    remaining bytes.  Strings are judged on the input, may overlap, and never cross texts.

    The method is prefix doubling.  Positions are first ranked by their next ``length / 2`` bytes;
    those with a unique rank can start no repeated string and are done.  The others are ranked again
    by pairs: their rank and the rank ``length / 2`` bytes further on, which together stand for
    ``length`` bytes.  Ranks are 64-bit hashes, so no global renumbering is needed.  Two things keep
    the tables small.  The first ranking uses anchors only, about one position in a hundred, chosen so
    that equal strings have the same anchor.  And anchors whose whole surroundings occur twice are
    settled at once; one of them stands for all where others still need comparing.

    Null and short texts lose nothing.  Repeated rows are copies of each other, so both lose what
    is long enough.  Other columns are ignored."""
    half = length // 2
    rows = docs.select(F.col(f"`{id_col}`").alias("_id"), text_of(text_col).alias("_text")).withColumn("_key", F.xxhash64("_id", "_text"))

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(key, *anchors(data, length)) for key, text in zip(batch.column(0).to_pylist(), batch.column(1))
                     if len(data := bytes_of(text.as_py())) >= length]
            if found:
                keys = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
                place, before, count, rank, around = (np.concatenate([f[k] for f in found]) for k in range(1, 6))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(place.astype(np.int32)), pa.array(before.astype(np.int32)), pa.array(count.astype(np.int32)),
                     signed(rank), signed(around)], names=["key", "place", "before", "count", "rank", "around"])

    first = stored(rows.where(F.octet_length("_text") >= length).select("_key", "_text").mapInArrow(
        find_anchors, "key long, place int, before int, count int, rank long, around long"), "repeats-anchors")
    # Stored, so that the join can split the rows of a common rank over several tasks.
    shared = stored(first.groupBy(F.col("rank").alias("_r")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_r"), "repeats-ranks")
    again = stored(first.join(shared, F.col("rank") == F.col("_r")).drop("_r"), "repeats-shared")

    kinds = stored(again.groupBy("rank", "around").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "place", "before", "count")).alias("one")), "repeats-kinds")
    settled = again.join(kinds.where("copies > 1").select("rank", "around"), ["rank", "around"]).select(
        "key", (F.col("place") - F.col("before")).alias("first"), (F.col("place") - F.col("before") + F.col("count") - 1).alias("last"))
    several = kinds.groupBy(F.col("rank").alias("_r")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_r")
    open_anchors = (kinds.join(several, F.col("rank") == F.col("_r")).select("one.*", "rank").groupBy(F.col("key").alias("_k"))
                    .agg(F.collect_list(F.struct("place", "before", "count", "rank")).alias("_open")))

    def pair_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for key, text, opened in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                _, rank = ranks(bytes_of(text.as_py()), half)
                doubled = mix(rank[:len(rank) - (length - half)] * np.uint64(3) + rank[length - half:])
                place, before, count, group = (opened.values.field(k).to_numpy() for k in range(4))
                runs = []
                for a, b, n, g in zip(place.tolist(), before.tolist(), count.tolist(), group.tolist()):
                    start = a - b
                    while start < a - b + n:  # runs are aligned to the anchor, so equal strings meet in one key
                        stop = min(a - b + n, start + RUN - (start - a) % RUN)
                        runs.append((g, (start - a) // RUN, key, start, doubled[start:stop].tobytes()))
                        start = stop
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*runs), (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary()))], names=["rank", "run", "key", "start", "ranks"])

    def find_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("key").to_numpy(), b.column("start").to_numpy(), b.column("ranks")) for b in batches if len(b)]
        if not parts:
            return
        key, start = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
        packed = [r for p in parts for r in p[2].to_pylist()]
        sizes = np.array([len(r) // 8 for r in packed])
        values = np.frombuffer(b"".join(packed), np.uint64)
        order = np.argsort(values)
        same = values[order][1:] == values[order][:-1]
        repeated = np.zeros(len(values), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        row = np.repeat(np.arange(len(sizes)), sizes)[repeated]
        at = (np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes))[repeated]
        begins = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]])) if len(row) else row
        ends = np.append(begins[1:], len(row)) - 1 if len(row) else row
        yield pa.RecordBatch.from_arrays([pa.array(key[row[begins]]), pa.array((start[row[begins]] + at[begins]).astype(np.int32)),
                                          pa.array((start[row[begins]] + at[ends]).astype(np.int32))], names=["key", "first", "last"])

    pairs = rows.join(open_anchors, F.col("_key") == F.col("_k")).select("_key", "_text", "_open").mapInArrow(
        pair_ranks, "rank long, run int, key long, start int, ranks binary")
    found = pairs.repartition("rank", "run").mapInArrow(find_equal, "key long, first int, last int")
    cuts = stored(settled.unionByName(found).groupBy(F.col("key").alias("_k"))
                  .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("_cuts")), "repeats-cuts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            out = []
            for text, cuts_of in zip(batch.column(1), batch.column(2)):
                data = bytes_of(text.as_py())
                spans = 0
                if cuts_of.is_valid:
                    edges = np.zeros(len(data) + 1, np.int32)
                    np.add.at(edges, cuts_of.values.field(0).to_numpy(), 1)
                    np.add.at(edges, cuts_of.values.field(1).to_numpy() + length, -1)
                    gone = np.cumsum(edges[:-1]) > 0
                    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    kept = data[~gone].tobytes()
                else:
                    kept = data.tobytes()
                out.append((len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(
                zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())))],
                names=[id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (rows.join(cuts, F.col("_key") == F.col("_k"), "left").select("_id", "_text", "_cuts")
            .mapInArrow(cut, f"`{id_col}` {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
