"""Quality rules about repetition, found exactly with suffix arrays over words.

The suffixes of all texts of a chunk are sorted by prefix doubling. Neighbours in that order share
the longest prefixes, so the longer of a suffix's two common prefixes is the longest repeat that
starts there; a repeat that does not continue one from the word before is maximal. The spans of
the maximal repeats are united, which gives the covered part of each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from encore.llm.words import BLANKS, chunks, in_small_batches, texts, words_of

SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "longest_repeat long, base_failed boolean, kept boolean")


@dataclass(frozen=True)
class RepetitionLimits:
    """A text is kept if it has ``min_words`` words, at most ``max_covered`` percent of them lie in
    repeats of ``window`` words or more, at most ``max_short_covered`` percent in those of
    ``short_window`` or more, the longest repeat is no longer than ``max_longest`` percent of the
    text, and there are at most ``max_symbols`` markup symbols for 100 words."""

    min_words: int = 20
    window: int = 8
    max_covered: int = 30
    short_window: int = 4
    max_short_covered: int = 60
    max_longest: int = 25
    max_symbols: int = 10


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """The places of ``codes`` in the order of the suffixes that start there.

    Suffixes are ranked by their first 1, 2, 4, ... items. Only those still tied are sorted again in each step.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    ranks = np.empty(n + 1, dtype=np.int64)
    ranks[n] = -1
    changes = np.concatenate([[True], codes[order[1:]] != codes[order[:-1]]])
    ranks[order] = np.maximum.accumulate(np.where(changes, np.arange(n), 0))
    tied, step = np.flatnonzero(~changes | np.append(~changes[1:], False)), 1  # places in the order
    while len(tied):
        at = order[tied]
        after = ranks[np.minimum(at + step, n)]
        resorted = np.lexsort((after, ranks[at]))
        at, after = at[resorted], after[resorted]
        order[tied] = at
        group = ranks[at]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (after[1:] != after[:-1])])
        ranks[at] = np.maximum.accumulate(np.where(new, tied, 0))
        tied = tied[~new | np.append(~new[1:], False)]
        step *= 2
    return order


def common_prefixes(codes: np.ndarray, a: np.ndarray, b: np.ndarray, at_once: int = 1 << 16) -> np.ndarray:
    """How many items the suffixes at ``a`` and ``b`` have in common, each pair of different places."""
    n, closed = len(codes), np.append(codes, -1)
    common, left = np.zeros(len(a), dtype=np.int64), np.arange(len(a))
    while len(left):
        width = max(1, at_once // len(left))
        x, y = ((side[left] + common[left])[:, None] + np.arange(width) for side in (a, b))
        same = closed[np.minimum(x, n)] == closed[np.minimum(y, n)]
        run = np.where(same.all(axis=1), width, same.argmin(axis=1))
        common[left] += run
        left = left[run == width]
    return common


def longest_repeats(codes: np.ndarray) -> np.ndarray:
    """For each place the length of the longest run of items from there that also begins elsewhere.

    Neighbours in the suffix order share the longest prefixes. Where the items before two neighbours are equal
    too, their common prefix is one shorter than at the place before, so only the others are compared.
    """
    n = len(codes)
    if n < 2:
        return np.zeros(n, dtype=np.int64)
    order, places = suffix_order(codes), np.arange(n)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    continued = (before > 0) & (places > 0) & (codes[places - 1] == codes[before - 1])
    compared = np.flatnonzero(~continued & (before >= 0))
    reach = np.where(continued, 0, places)
    reach[compared] += common_prefixes(codes, compared, before[compared])
    common = np.maximum.accumulate(reach) - places
    repeats = common.copy()
    repeats[order[:-1]] = np.maximum(common[order[:-1]], common[order[1:]])
    return repeats


def repeated_spans(repeats: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the maximal repeats of at least ``least`` items."""
    continued = np.concatenate([[0], repeats[:-1] - 1])
    starts = np.flatnonzero((repeats >= least) & (repeats > continued))
    return starts, repeats[starts]


def covered_places(repeats: np.ndarray, least: int) -> np.ndarray:
    """Which places lie in the union of the maximal repeats of at least ``least`` items."""
    starts, lengths = repeated_spans(repeats, least)
    open_spans = np.zeros(len(repeats) + 1, dtype=np.int64)
    np.add.at(open_spans, starts, 1)
    np.add.at(open_spans, starts + lengths, -1)
    return np.cumsum(open_spans[:-1]) > 0


def measure(batch_texts: list[str], limits: RepetitionLimits) -> dict[str, list]:
    """The columns of ``MEASURES`` for each text."""
    known: dict[bytes, int] = {}
    coded = [np.fromiter((known.setdefault(w, len(known)) for w in words_of(t)), np.int64) for t in batch_texts]
    counts = np.array([len(c) for c in coded], dtype=np.int64)
    codes = np.concatenate(coded) if coded else np.zeros(0, np.int64)
    text_of = np.repeat(np.arange(len(coded)), counts)
    # Words of different texts get different codes, so no repeat crosses from one text to another.
    repeats = longest_repeats(text_of * (len(known) + 1) + codes)
    covered, covered_briefly = (
        np.bincount(text_of, covered_places(repeats, least), len(coded)).astype(np.int64)
        for least in (limits.window, limits.short_window))
    starts, lengths = repeated_spans(repeats, limits.window)
    longest = np.zeros(len(coded), dtype=np.int64)
    np.maximum.at(longest, text_of[starts], lengths)

    symbols = np.array([sum(map(t.count, SYMBOLS)) for t in batch_texts])
    repeated_lines = []
    for text in batch_texts:
        lines = [line for line in text.split("\n") if line.strip(BLANKS)]
        repeated_lines.append(len(lines) - len(set(lines)))
    failed = (counts < limits.min_words) | (100 * covered > limits.max_covered * counts)
    kept = (~failed & (100 * covered_briefly <= limits.max_short_covered * counts)
            & (100 * longest <= limits.max_longest * counts) & (100 * symbols <= limits.max_symbols * counts))
    return {"n_words": counts, "word_chars": [len(t) - sum(map(t.count, BLANKS)) for t in batch_texts],
            "n_symbols": symbols, "n_dup_lines": repeated_lines, "n_repeat_words": covered,
            "longest_repeat": longest, "base_failed": failed, "kept": kept}


def measure_repetition(documents: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """doc_id and the repetition measures of every row of ``documents`` (doc_id, text).

    A null text has no words, so it fails. Repeated rows are measured each for itself, and columns
    beside the two play no part. An empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, max_bytes=1 << 20):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **{
                k: pa.array(v) for k, v in measure(texts(batch), limits).items()}})

    return in_small_batches(documents).select("doc_id", "text").mapInArrow(run, f"doc_id long, {MEASURES}")


def drop_repetitive(documents: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """The rows of ``documents`` (text and any others) whose text passes all limits, with all columns as they were.

    A null text has no words and is dropped. Repeated rows all stay or all go, and an empty table stays empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, max_bytes=1 << 20):
            yield batch.filter(pa.array(measure(texts(batch), limits)["kept"]))

    return in_small_batches(documents).mapInArrow(run, documents.schema)
