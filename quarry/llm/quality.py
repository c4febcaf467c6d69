"""Text quality by compression: which of two dictionaries, of good or of bad text, helps more."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import text_of

#: Labelled rows per class that the model is fitted on: half for the dictionaries, half for the calibration.
SAMPLE_ROWS = 3000
#: A sample row gives the dictionaries PIECES pieces of SNIPPET characters, spread evenly from its start to its end.
PIECES = 6
SNIPPET = 200
DICTIONARY_BYTES = 1 << 17
#: Texts are compressed in pieces of this many bytes, so that the dictionaries matter for long texts too.
PIECE = 2048
LEVEL = 3
#: Figures that ``QualityModel.measure`` makes of a text.
FIGURES = 6


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...] = ()

    def measure(self, texts: list[str]) -> np.ndarray:
        """Columns made from two figures of each whole text: the difference between its sizes under
        the bad and the good dictionary over their mean, and that mean over its plain size."""
        packers = [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
                                            write_dict_id=False) for d in (self.good, self.bad)]
        sizes = np.zeros((len(texts), 3))
        for i, text in enumerate(texts):
            data = text.encode("utf-8", "replace")
            pieces = [data[k:k + PIECE] for k in range(0, len(data), PIECE)] or [b""]
            sizes[i] = [*(sum(len(p.compress(piece)) for piece in pieces) for p in packers), len(data)]
        good, bad, plain = sizes.T
        gain, rate = 2 * (bad - good) / (bad + good + 20), (bad + good) / 2 / (plain + 20)
        return np.column_stack([gain, rate, rate ** 2, gain * rate, np.log(rate + 0.01), np.ones_like(gain)])

    def score(self, texts: list[str]) -> np.ndarray:
        return logistic(self.measure(texts) @ np.array(self.weights))


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibrate(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Coefficients of a weighted logistic fit; the last column of ``x`` is constant.  Newton's method
    with a ridge of 1 on the standardised slopes."""
    center, scale = x.mean(0), x.std(0)
    center[-1], scale = 0.0, np.where(scale > 1e-12, scale, 1.0)
    design, beta = (x - center) / scale, np.zeros(x.shape[1])
    ridge = np.diag([*[1.0] * (len(beta) - 1), 1e-6])
    for _ in range(100):
        p = logistic(design @ beta)
        step = np.linalg.solve(design.T @ (design * (weight * p * (1 - p) + 1e-9)[:, None]) + ridge,
                               design.T @ (weight * (y - p)) - ridge @ beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    beta = beta / scale
    beta[-1] -= beta[:-1] @ center[:-1]
    return tuple(beta.tolist())


def dictionary(snippets: list[bytes]) -> bytes:
    """A zstandard dictionary of ``snippets``; too few to train one serve as raw content."""
    try:
        size = min(DICTIONARY_BYTES, max(1024, sum(map(len, snippets)) // 4))
        return zstandard.train_dictionary(size, snippets, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(snippets)[-DICTIONARY_BYTES:].ljust(8, b"\n")


def spread_pieces(text: Column) -> Column:
    """``PIECES`` pieces of a text from its start to its end; the whole text where it is no longer than they are."""
    room = F.length(text) - SNIPPET
    pieces = F.array(*[F.substring(text, F.floor(room * k / (PIECES - 1)).cast("int") + 1, F.lit(SNIPPET)) for k in range(PIECES)])
    return F.when(F.length(text) <= PIECES * SNIPPET, F.array(text)).otherwise(pieces)


def measured(rows: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, hash, figures`` of whole texts, computed where the rows are."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures = pa.array(model.measure(batch.column("text").to_pylist()).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("hash"), figures], names=["doc_id", "hash", "figures"])

    return rows.select("doc_id", "hash", "text").mapInArrow(add, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, hash long, figures array<double>")


def usable_labels(labels: DataFrame) -> DataFrame:
    """The distinct ``_id, quality`` that say good (1) or bad (0)."""
    return labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("_id"), "quality").distinct()


def class_counts(labels: DataFrame) -> dict[int, int]:
    """How many usable labels there are of each class."""
    return {r["quality"]: r["n"] for r in usable_labels(labels).groupBy("quality").agg(F.count(F.lit(1)).alias("n")).collect()}


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits the dictionaries and the calibration on labelled documents.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad; other values are ignored).  At
    most ``SAMPLE_ROWS`` rows per class are read, chosen by a hash of the id.  The dictionaries see
    pieces from all over these texts, and the calibration measures them whole.  It weighs
    them so that the classes keep their shares among all labels.  Without labels of both
    classes the model cannot be fitted, and an error says so.  Where none of the labelled
    documents is in ``docs``, every text scores 0.5."""
    usable, counts = usable_labels(labels), class_counts(labels)
    if set(counts) != {0, 1}:
        raise ValueError("labels of good and of bad documents are needed")
    chosen = [usable.where(F.col("quality") == q).orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE_ROWS) for q in (0, 1)]
    picked = F.broadcast(chosen[0].unionByName(chosen[1]))  # 2 * SAMPLE_ROWS ids at most
    rows = (docs.select(F.col("doc_id"), text_of("text").alias("text")).join(picked, F.col("doc_id") == F.col("_id"))
            .select("doc_id", "quality", "text", F.xxhash64("text").alias("hash")))
    sample = rows.select("doc_id", "quality", "hash", spread_pieces(F.col("text")).alias("pieces")).collect()
    if not sample:
        return QualityModel(dictionary([]), dictionary([]), (0.0,) * FIGURES)
    sample.sort(key=lambda r: (r["hash"], r["doc_id"]))

    first, held = sample[::2], sample[1::2] or sample
    draft = QualityModel(*(dictionary([p.encode() for r in first if r["quality"] == q for p in r["pieces"]]) for q in (1, 0)))
    figures = {(r["doc_id"], r["hash"]): r["figures"] for r in measured(rows, draft).collect()}
    y = np.array([r["quality"] for r in held], dtype=float)
    totals = {q: max(1.0, float((y == q).sum())) for q in (0, 1)}
    weight = np.array([counts[int(q)] / totals[int(q)] for q in y]) * len(y) / sum(counts.values())
    return QualityModel(draft.good, draft.bad, calibrate(np.array([figures[r["doc_id"], r["hash"]] for r in held]), y, weight))


def scored(docs: DataFrame, model: QualityModel, out: str = "score") -> DataFrame:
    """``docs`` with ``out``, the probability that a text is good; a column of that name is replaced.

    Null and empty texts get the score of a text that neither dictionary helps with."""
    whole = "_text"
    while whole in docs.columns:
        whole += "_"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score([t or "" for t in batch.column(whole).to_pylist()])
            names = [name for name in batch.schema.names if name != whole]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), pa.array(scores)], names=[*names, out])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != out]
    return (docs.drop(out).withColumn(whole, text_of("text"))
            .mapInArrow(add, ", ".join([*fields, f"`{out}` double"])))
