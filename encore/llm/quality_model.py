"""Text quality scores from a factorisation machine.

Inputs are the hashed words of a text, statistics of its structure and its length. The machine adds to
a linear score an interaction of every two inputs, whose strength is the product of two short vectors.
The sum over all pairs equals half the difference between the square of the sum and the sum of the
squares, so a text is scored in time linear in its number of distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.repetition import SYMBOLS
from encore.llm.words import chunks, in_small_batches, texts, words

WORD_BUCKETS = 1 << 15
STATISTICS = ("log_words", "log_chars", "word_length", "symbols", "repeated_lines", "distinct_words",
              "same_as_previous", "capitals", "digits", "sentence_ends")
N_INPUTS = WORD_BUCKETS + len(STATISTICS)


@dataclass(frozen=True)
class Inputs:
    """Sparse inputs of some texts: ``ids`` and ``values`` of text i lie from bounds[i] to bounds[i + 1]."""

    bounds: np.ndarray
    ids: np.ndarray
    values: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def inputs_of(batch_texts: list[str]) -> Inputs:
    """Word shares scaled to length one, and the statistics, for each text."""
    split = [words(t) for t in batch_texts]
    n = len(split)
    counts = np.array([len(w) for w in split], dtype=np.int64)
    codes = np.fromiter((crc32(w) for ws in split for w in ws), np.int64, counts.sum())
    row = np.repeat(np.arange(n), counts)
    hashed, times = np.unique(row * WORD_BUCKETS + codes % WORD_BUCKETS, return_counts=True)
    word_row, word_id = hashed // WORD_BUCKETS, hashed % WORD_BUCKETS
    norm = np.sqrt(np.bincount(word_row, times.astype(float) ** 2, n))
    per_word = np.maximum(counts, 1)
    chars = np.array([len(t) for t in batch_texts])
    lines = [[x for x in t.split("\n") if x] for t in batch_texts]
    same = np.bincount(row[1:], (codes[1:] == codes[:-1]) & (row[1:] == row[:-1]), n) if len(row) else np.zeros(n)
    statistics = np.stack([
        np.log1p(counts) / 5, np.log1p(chars) / 8, np.minimum(chars / per_word / 10, 3),
        np.minimum([sum(map(t.count, SYMBOLS)) for t in batch_texts] / per_word, 1) * 3,
        np.array([1 - len(set(x)) / max(1, len(x)) for x in lines]) * 3,
        np.bincount(word_row, minlength=n) / per_word, same / per_word * 3,
        np.array([sum(w[:1].isupper() for w in ws) for ws in split]) / per_word,
        np.array([sum(w[:1].isdigit() for w in ws) for ws in split]) / per_word,
        np.minimum([t.count(".") for t in batch_texts] / per_word * 5, 3)], axis=1).astype(np.float32)
    ids = np.concatenate([word_id, np.tile(np.arange(WORD_BUCKETS, N_INPUTS), n)])
    values = np.concatenate([times / norm[word_row], statistics.ravel()]).astype(np.float32)
    by_row = np.argsort(np.concatenate([word_row, np.repeat(np.arange(n), len(STATISTICS))]), kind="stable")
    sizes = np.bincount(word_row, minlength=n) + len(STATISTICS)
    return Inputs(np.concatenate([[0], np.cumsum(sizes)]), ids[by_row].astype(np.int32), values[by_row])


@dataclass
class FactorisationMachine:
    """``bias``, one weight for each input, and one vector of interactions for each input."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def parts(self, x: Inputs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores before squashing, each text's summed vectors, and every input's scaled vector."""
        scaled = self.vectors[x.ids] * x.values[:, None]
        sums = np.add.reduceat(scaled, x.bounds[:-1], axis=0)
        squares = np.add.reduceat((scaled ** 2).sum(1), x.bounds[:-1])
        linear = np.add.reduceat(self.weights[x.ids] * x.values, x.bounds[:-1])
        return self.bias + linear + ((sums ** 2).sum(1) - squares) / 2, sums, scaled

    def scores(self, x: Inputs) -> np.ndarray:
        if len(x.bounds) < 2:
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.parts(x)[0].astype(float), -30, 30)))


def fit_machine(samples: list[tuple[Inputs, np.ndarray]], rank: int = 6, passes: int = 8, rate: float = 0.1,
                seed: int = 7) -> FactorisationMachine:
    """Fit by AdaGrad on small batches of (inputs, labels 0 or 1)."""
    rng = np.random.default_rng(seed)
    machine = FactorisationMachine(0.0, np.zeros(N_INPUTS, np.float32),
                                   rng.normal(0, 0.05, (N_INPUTS, rank)).astype(np.float32))
    seen_weights, seen_vectors = np.full(N_INPUTS, 1e-3), np.full((N_INPUTS, rank), 1e-3)
    for _ in range(passes):
        for i in rng.permutation(len(samples)):
            x, labels = samples[i]
            raw, sums, scaled = machine.parts(x)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels) / len(labels)
            rows = x.rows()
            pull = (error[rows] * x.values).astype(np.float32)
            machine.bias -= rate * float(error.sum())
            step = np.bincount(x.ids, pull, N_INPUTS) + 1e-5 * machine.weights
            seen_weights += step ** 2
            machine.weights -= (rate * step / np.sqrt(seen_weights)).astype(np.float32)
            turn = pull[:, None] * (sums[rows] - scaled)
            for k in range(rank):
                step = np.bincount(x.ids, turn[:, k], N_INPUTS) + 1e-5 * machine.vectors[:, k]
                seen_vectors[:, k] += step ** 2
                machine.vectors[:, k] -= (rate * step / np.sqrt(seen_vectors[:, k])).astype(np.float32)
    return machine


def learn_quality(documents: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> FactorisationMachine:
    """Fit a machine to ``labels`` (doc_id, quality 0 or 1) of texts in ``documents`` (doc_id, text).

    At most ``max_rows`` labels are used, chosen by a hash of doc_id; that bounds what is sent to the
    tasks and what the driver gathers. Labels without a value or a document play no part. Without any
    label every text scores near 0.5.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, max_rows=256):
            x = inputs_of(texts(batch))
            yield pa.RecordBatch.from_pydict({
                "first": [batch.column("doc_id")[0].as_py()], "bounds": [x.bounds.astype("<i8").tobytes()],
                "ids": [x.ids.astype("<i4").tobytes()], "inputs": [x.values.astype("<f4").tobytes()],
                "labels": [np.array(batch.column("quality").to_pylist(), "<f4").tobytes()]})

    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality")
            .mapInArrow(run, "first long, bounds binary, ids binary, inputs binary, labels binary").collect())
    samples = [(Inputs(np.frombuffer(r.bounds, "<i8"), np.frombuffer(r.ids, "<i4"), np.frombuffer(r.inputs, "<f4")),
                np.frombuffer(r.labels, "<f4")) for r in sorted(rows, key=lambda r: r["first"])]
    return fit_machine(samples)


def score_quality(documents: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and predicted (1 from 0.5 on) of every row.

    A null text is scored as an empty one. Only ``text`` enters the score; repeated rows score alike,
    and an empty table gives no rows.
    """
    model = documents.sparkSession.sparkContext.broadcast(machine)  # one weight and vector for each input

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, max_bytes=2 << 20):
            score = model.value.scores(inputs_of(texts(batch)))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": score,
                                              "predicted": (score >= 0.5).astype(np.int32)})

    return in_small_batches(documents).select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")
