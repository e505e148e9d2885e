"""Groups of near-equal texts: an exact join on the Jaccard similarity of word shingles.

Two texts link when their shingle sets share enough of their union. Sets are ordered from rare to
frequent shingles. If two sets are similar, then for every number m the first few shingles of each, m
more than a single match needs, have m in common. Each text picks its own m by the estimated cost of
the candidates that it would meet: the longer the prefix, the more matches are asked for before a pair
is checked.

Equal sets are collapsed first. Candidates are then checked in two steps, so that a large group of
near copies does not give all its pairs: every text is compared with one member of each shingle's
bucket, and the components found are joined up; only pairs from different components remain.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.words import chunks, in_small_batches, texts, words
from encore.session import new_run_dir
from encore.sources.tables import materialize

COUNTERS = 1 << 20  # of the frequency sketch: 4 MB, whatever the corpus
PART = 1 << 16
FAN_IN = 64
ID_BITS = 1 << 25  # of the filter that picks the texts to check: 4 MB
BITMAP = 1 << 15  # bits in one bitmap of Spark's bitmap functions


@dataclass(frozen=True)
class Similarity:
    """Sets of ``shingle`` words link when 100 times their common part is ``percent`` times their union or more."""

    shingle: int = 5
    percent: int = 80
    most_matches: int = 4

    def least_overlap(self, a: Column, b: Column) -> Column:
        """The common part that two sets of these sizes need."""
        return F.ceil((a + b) * self.percent / F.lit(100.0 + self.percent) - 1e-9)


class WordCodes(dict):
    """64-bit codes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 40 and len(self) < 300_000:
            self[word] = code
        return code


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(text: str, n: int, codes: WordCodes) -> np.ndarray:
    """The set of a text's shingles as sorted 64-bit codes. ASCII capitals count as small letters.

    A text with fewer than ``n`` words is one shingle, one without words has none.
    """
    found = words(text)
    coded = np.fromiter(map(codes.__getitem__, (w.lower() for w in found)), np.uint64, len(found))
    size = min(n, len(coded))
    if not size:
        return coded
    total = np.full(len(coded) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        total = mixed(total + coded[i:len(coded) - size + 1 + i])
    return np.unique(total)


SUMMARY_SCHEMA = "doc_id long, n_shingles long, digest binary, task long, part int, counts binary"


def summarise(documents: DataFrame, rule: Similarity) -> DataFrame:
    """One row per document with its set's size and digest; also each task's part of the frequency sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = WordCodes(), np.zeros(COUNTERS, dtype=np.int64)
        for batch in chunks(batches):
            sets = [shingles(t, rule.shingle, codes) for t in texts(batch)]
            places = np.concatenate(sets) >> np.uint64(44)
            counts += np.bincount(places.astype(np.int64), minlength=COUNTERS)
            n = len(sets)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                "task": pa.nulls(n, pa.int64()), "part": pa.nulls(n, pa.int32()), "counts": pa.nulls(n, pa.binary())})
        parts = np.minimum(counts, (1 << 32) - 1).astype("<u4").reshape(-1, PART)
        filled = [i for i, p in enumerate(parts) if p.any()]
        n, task = len(filled), TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.nulls(n, pa.int64()), "n_shingles": pa.nulls(n, pa.int64()), "digest": pa.nulls(n, pa.binary()),
            "task": pa.array([task] * n, pa.int64()), "part": pa.array(filled, pa.int32()),
            "counts": pa.array([parts[i].tobytes() for i in filled], pa.binary())})

    return in_small_batches(documents).select("doc_id", "text").mapInArrow(run, SUMMARY_SCHEMA)


def frequencies(sketch: DataFrame) -> np.ndarray:
    """Add up the tasks' sketches, ``FAN_IN`` at a time, into estimates of how often shingles occur.

    What any counter holds by chance is taken off, so shingles that hardly repeat get 0.
    """

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, "<u4").astype(np.int64) for c in rows["counts"])
        return pd.DataFrame({"task": [int(rows["task"].iloc[0]) // FAN_IN], "part": [int(rows["part"].iloc[0])],
                             "counts": [np.minimum(total, (1 << 32) - 1).astype("<u4").tobytes()]})

    last = sketch.agg(F.max("task")).first()[0]
    while last:
        sketch = (sketch.groupBy("part", F.floor(F.col("task") / FAN_IN).alias("group"))
                  .applyInPandas(lambda key, rows: add(rows), "task long, part int, counts binary"))
        last //= FAN_IN
    counts = np.zeros((COUNTERS // PART, PART))
    for row in sketch.select("part", "counts").collect():  # 16 parts of 256 kB
        counts[row["part"]] = np.frombuffer(row["counts"], "<u4")
    usual = np.median(counts)
    return np.maximum(counts.ravel() - usual - 4 * np.sqrt(usual) - 1, 0).astype(np.float32)


PREFIX_SCHEMA = "id long, digest binary, n int, matches int, prefix array<long>"


def prefixes(documents: DataFrame, rule: Similarity, frequency: np.ndarray) -> DataFrame:
    """Each document's rarest shingles in order, and how many of them a similar text must share."""
    shared = documents.sparkSession.sparkContext.broadcast(frequency)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in chunks(batches):
            out: dict[str, list] = {k: [] for k in ("id", "digest", "n", "matches", "prefix")}
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
                found = shingles(text, rule.shingle, codes)
                n = len(found)
                if not n or doc_id is None:
                    continue
                often = shared.value[(found >> np.uint64(44)).astype(np.int64)]
                # Steps of a power of two, then the code: one order for all texts.
                order = np.lexsort((found, np.ceil(np.log2(1 + often))))
                single = n - -(-rule.percent * n // 100) + 1
                most = min(rule.most_matches, n - single + 1)
                met = np.cumsum(often[order[:single + most - 1]] + 1)[single - 1:]
                asked = np.arange(1, most + 1)
                # Reading a bucket's entry costs 1, checking a pair 50; few share several shingles by chance.
                matches = 1 + int(np.argmin(met + 50 * met / asked ** 2))
                out["id"].append(doc_id)
                out["digest"].append(xxhash.xxh3_128_digest(found.tobytes()))
                out["n"].append(n)
                out["matches"].append(matches)
                out["prefix"].append(found[order[:single + matches - 1]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(out.values(), (pa.int64(), pa.binary(), pa.int32(), pa.int32(),
                                                              pa.list_(pa.int64())))], names=list(out))

    return in_small_batches(documents).select("doc_id", "text").mapInArrow(run, PREFIX_SCHEMA)


def may_be_similar(rule: Similarity, a: str, b: str) -> Column:
    """Whether the shingle that rows ``a`` and ``b`` share can be the last of the matches asked for.

    Then each text has as many shingles before it that others share too, and enough behind it to reach
    the similarity. Similar texts have exactly one such last match, so no link is lost.
    """
    def of(side: str, name: str) -> Column:
        return F.col(f"{side}.{name}")

    rest = F.least(of(a, "n") - of(a, "place"), of(b, "n") - of(b, "place")) - 1
    sizes = 100 * F.least(of(a, "n"), of(b, "n")) >= rule.percent * F.greatest(of(a, "n"), of(b, "n"))
    asked = F.least(of(a, "matches"), of(b, "matches"))
    return (sizes & (F.least(of(a, "earlier"), of(b, "earlier")) >= asked - 1)
            & (asked + rest >= rule.least_overlap(of(a, "n"), of(b, "n"))))


def id_filter(ids: DataFrame) -> np.ndarray:
    """Bits that are set for every one of ``ids``; with more ids than bits it lets others pass too."""
    bit = F.pmod("id", F.lit(ID_BITS)) + 1
    rows = (ids.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    bits = np.zeros((ID_BITS // BITMAP, BITMAP // 8), dtype=np.uint8)
    for row in rows:
        bits[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def sharing_enough(pairs: DataFrame, prefix: DataFrame) -> DataFrame:
    """Those ``pairs`` (a, b) whose prefixes have as many shingles in common as the less strict text asks for."""
    first = prefix.select(F.col("id").alias("a"), F.col("matches").alias("asked_a"), F.col("prefix").alias("prefix_a"))
    second = prefix.select(F.col("id").alias("b"), F.col("matches").alias("asked_b"), F.col("prefix").alias("prefix_b"))
    return (pairs.join(first, "a").join(second, "b")
            .where(F.size(F.array_intersect("prefix_a", "prefix_b")) >= F.least("asked_a", "asked_b")).select("a", "b"))


def similar_pairs(pairs: DataFrame, documents: DataFrame, rule: Similarity) -> DataFrame:
    """Those ``pairs`` (a, b) of doc_ids whose full shingle sets reach the similarity."""
    spark = documents.sparkSession
    wanted = spark.sparkContext.broadcast(id_filter(
        pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id")))))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            bit = batch.column("doc_id").to_numpy() % ID_BITS
            batch = batch.filter(pa.array((wanted.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1))
            for part in chunks([batch]):
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("doc_id"),
                    "shingles": pa.array([shingles(t, rule.shingle, codes).tobytes() for t in texts(part)], pa.binary())})

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
                common = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * common >= rule.percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # The texts are read again, but only sets that a pair needs are written, and no text is shuffled.
    found = materialize(in_small_batches(documents).select("doc_id", "text").where("doc_id IS NOT NULL")
                        .mapInArrow(sets, "id long, shingles binary"), posixpath.join(new_run_dir(spark, "similar"), "sets"))
    first = found.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    second = found.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "set_a", "set_b").mapInArrow(check, "a long, b long")


def links_to_pivots(members: DataFrame, rule: Similarity) -> DataFrame:
    """Candidates that pair each text with one text of each shared shingle's bucket.

    That is the text with the fewest rare shingles of its own before it, which is closest to the others.
    """
    pivots = (members.groupBy("token").agg(F.min(F.struct("place", "id", "n", "matches", "earlier")).alias("pivot"))
              .select("token", "pivot.*"))
    return (members.alias("x").join(pivots.alias("y"), "token")
            .where((F.col("x.id") != F.col("y.id")) & may_be_similar(rule, "x", "y"))
            .select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct())


def links_between(members: DataFrame, components: DataFrame, rule: Similarity) -> DataFrame:
    """Candidates from different components.

    In each bucket the rows outside its largest component meet all others; those inside never meet
    each other. Rows that can't reach the bucket's shortest text are dropped before.
    """
    placed = (members.join(components.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    buckets = (placed.groupBy("token", "component").agg(F.count("*").alias("rows"), F.min("n").alias("least"))
               .groupBy("token").agg(F.max(F.struct("rows", "component")).alias("main"), F.count("*").alias("parts"),
                                     F.min("least").alias("least"))
               .where("parts > 1").select("token", F.col("main.component").alias("main"), "least"))
    size = F.greatest("least", F.ceil(F.col("n") * rule.percent / 100 - 1e-9))
    mixed_buckets = placed.join(buckets, "token").where(
        F.col("matches") + F.col("n") - F.col("place") - 1 >= rule.least_overlap(F.col("n"), size))
    x, y = mixed_buckets.where("component <> main").alias("x"), mixed_buckets.alias("y")
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.id") < F.col("y.id"))
    return (x.join(y, "token")
            .where((F.col("x.component") != F.col("y.component")) & once & may_be_similar(rule, "x", "y"))
            .select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct())


def similar_groups(documents: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``documents`` (doc_id, text).

    component_id is the smallest doc_id that links lead to, the row's own included. Null texts and
    texts without words link with nothing. Repeated rows share a component; rows without doc_id get
    that of an equal text, or null. An empty table gives no rows, and other columns play no part.
    """
    spark = documents.sparkSession
    run = new_run_dir(spark, "similar")
    summary = materialize(summarise(documents, rule), posixpath.join(run, "summary"))
    rows = summary.where("part IS NULL").select("doc_id", "n_shingles", "digest")
    # Equal sets are one node, named by their smallest doc_id.
    nodes = materialize(rows.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest")
                        .agg(F.min("doc_id").alias("id")), posixpath.join(run, "nodes"))
    frequency = frequencies(summary.where("part IS NOT NULL").select("task", "part", "counts"))
    prefix = materialize(prefixes(documents, rule, frequency).join(nodes, ["id", "digest"], "left_semi"),
                         posixpath.join(run, "prefixes"))
    entries = prefix.select("id", "n", "matches", F.posexplode("prefix").alias("place", "token"))
    shared = entries.groupBy("token").agg(F.count("*").alias("texts")).where("texts > 1").select("token")
    in_text = Window.partitionBy("id").orderBy("place")
    members = materialize(entries.join(shared, "token").withColumn("earlier", F.row_number().over(in_text) - 1),
                          posixpath.join(run, "members"))

    pivots = materialize(sharing_enough(links_to_pivots(members, rule), prefix), posixpath.join(run, "pivots"))
    near = materialize(similar_pairs(pivots, documents, rule), posixpath.join(run, "near"))
    components = connected_components(near)
    candidates = materialize(sharing_enough(links_between(members, components, rule), prefix), posixpath.join(run, "candidates"))
    further = materialize(similar_pairs(candidates, documents, rule), posixpath.join(run, "further"))
    if not further.isEmpty():
        stars = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
        components = connected_components(stars.unionByName(further))

    named = (nodes.join(components, nodes["id"] == components["node"], "left")
             .select("digest", F.coalesce("component", "id").alias("component_id")))
    return (rows.join(named, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each_group(documents: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """``documents`` with one row left of each group of near-equal texts: that with the smallest doc_id.

    Exact repeats of that row leave one row too. Rows without words or without doc_id all stay.
    """
    groups = similar_groups(documents, rule)
    dropped = groups.where("n_shingles > 0 AND doc_id <> component_id").select("doc_id").distinct()
    wordy = F.col("doc_id").isNotNull() & F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
    return kept.where(wordy).dropDuplicates(["doc_id"]).unionByName(kept.where(~wordy))
