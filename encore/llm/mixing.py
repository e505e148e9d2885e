"""Mixing of sources to target weights, in blocks of equal length.

Each source's documents, one after another, are cut into blocks of ``block_words`` words. The mix is
written as output shards of equal numbers of slots. For each shard, the number of slots of every source
is drawn from a multinomial distribution; numbered through over all shards, a source's slots are mapped
to its blocks by pseudorandom permutations, a new one for each pass over the source. Joined by block,
this tells how often each part of each document is taken. The same seed gives the same mix.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.words import BLANKS, chunks, in_small_batches
from encore.session import new_run_dir
from encore.sources.tables import materialize

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """Weights repeat over the sources in order of their names, a missing name last. The mix has
    ``share`` times the words of all sources, and takes a source at most ``most`` times."""

    weights: tuple[float, ...] = (3, 1, 2)
    share: float = 1.5
    most: float = 2.0
    block_words: int = 128
    shard_slots: int = 4096
    seed: int = 17


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; what exceeds ``most`` times a source's size is shared among the others."""
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(total)
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > most * sizes[i]}
        for i in full or free:
            targets[i] = most * sizes[i] if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def permuted(places: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of 0 .. size - 1, chosen by ``key``, sends ``places``.

    Four rounds that each add a hash of one half of the bits to the other permute the next larger even
    power of two; results beyond ``size`` go through again until they fall inside.
    """
    half = max(1, (max(1, size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    out = places.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        x = out[todo]
        left, right = x >> np.uint64(half), x & mask
        for turn in range(4):
            mixed = (right + np.uint64(key * 4 + turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def document_key() -> list[Column]:
    """Tells rows apart: exact repeats of a document's id, source and text are one document."""
    return [F.coalesce("doc_id", F.lit(-1)).alias("key"),
            F.xxhash64(F.col("doc_id").isNull(), "source", F.col("source").isNull(), "text").alias("content")]


def placed_documents(documents: DataFrame, run: str) -> DataFrame:
    """Each document's size and the words of its source before it, without a task that sees a whole source.

    Documents are dealt to ranges of (source, doc_id); sums inside each range are shifted by the totals of
    the ranges before it.
    """
    sized = documents.select("doc_id", "source", *document_key(),
                             F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    order = ["source", "key", "content"]
    ranged = materialize(sized.distinct().repartitionByRange(*order)
                         .withColumn("range", F.spark_partition_id()), posixpath.join(run, "sizes"))
    before = Window.partitionBy("source", "range").orderBy("key", "content").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (ranged.groupBy("source", "range").agg(F.sum("size").alias("n"))
              .select(F.col("source").alias("of"), F.col("range").alias("in"),
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift")))
    local = ranged.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    return (local.join(shifts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in")))
            .withColumn("start", F.col("start") + F.col("shift")).drop("of", "in", "shift", "range"))


def drawn_blocks(documents: DataFrame, sources: list[dict], plan: MixPlan) -> DataFrame:
    """Every slot of the mix: shard, source_no and the block that fills it.

    ``sources`` has one entry per source, with the blocks it has and the slots it is due. What chance
    draws beyond a source's due is left out, and what falls short fills one last shard.
    """
    spark = documents.sparkSession
    due = np.array([s["slots"] for s in sources], dtype=np.int64)
    have = [s["blocks"] for s in sources]
    n_shards = int(due.sum()) // plan.shard_slots
    chances = due / max(1, due.sum())

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (i for batch in batches for i in batch.column("id").to_pylist()):
            n = np.random.default_rng((plan.seed, shard)).multinomial(plan.shard_slots, chances)
            yield pa.RecordBatch.from_pydict({"shard": np.full(len(n), shard), "source_no": np.arange(len(n)), "n": n})

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            source, size = row["source_no"], have[row["source_no"]]
            slots = np.arange(row["first"], row["first"] + row["n"])
            for turn in np.unique(slots // size):
                own = slots[slots // size == turn] % size
                blocks = permuted(own, size, hash((plan.seed, source, int(turn))) & 0xFFFFFFFF)
                yield pa.RecordBatch.from_pydict({"shard": np.full(len(own), row["shard"]),
                                                  "source_no": np.full(len(own), source), "block": blocks})

    drawn = spark.range(n_shards).mapInArrow(draw, "shard long, source_no long, n long")
    last = spark.createDataFrame([(n_shards, i, int(n)) for i, n in enumerate(due)], drawn.schema)
    dues = F.array(*[F.lit(int(n)) for n in due])[F.col("source_no").cast("int")]
    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counted = (drawn.unionByName(last).withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
               .withColumn("n", F.least("n", dues - F.col("first"))).where("n > 0"))
    # The counts are a small table that would stay in one task, but the slots they stand for grow with the corpus.
    counted = counted.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard", "source_no")
    return counted.mapInArrow(fill, "shard long, source_no long, block long")


def mix_parts(documents: DataFrame, plan: MixPlan = MixPlan()) -> tuple[DataFrame, DataFrame]:
    """The documents with their sources' targets, and the parts of them that the mix takes.

    ``documents`` holds doc_id, source and text. The first result has doc_id, key, content, size,
    source_size and target; the second has key, content, the part's first word, its number of words, and
    how many times it is taken. A null text has no words. Exact repeats count once. The number of sources
    is taken to be that of a configuration: their sizes are gathered on the driver.
    """
    run = new_run_dir(documents.sparkSession, "mix")
    placed = materialize(placed_documents(documents, run), posixpath.join(run, "placed"))
    sources = [r.asDict() for r in placed.groupBy("source").agg(F.sum("size").alias("size"))
               .orderBy(F.asc_nulls_last("source")).collect()]
    weights = [plan.weights[i % len(plan.weights)] for i in range(len(sources))]
    sizes = [s["size"] for s in sources]
    for s, target in zip(sources, capped_targets(sizes, weights, plan.share * sum(sizes), plan.most)):
        s["target"], s["blocks"] = target, -(-s["size"] // plan.block_words)
        s["slots"] = min(round(target / plan.block_words), int(plan.most * s["blocks"]))
        if target == plan.most * s["size"]:  # all of it, its last short block too
            s["slots"] = int(plan.most * s["blocks"])
    spark = documents.sparkSession
    table = spark.createDataFrame(
        [(i, s["source"], s["size"], s["target"], s["size"]) for i, s in enumerate(sources)],
        "source_no long, of string, source_size long, target double, n long").drop("n")
    described = (placed.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("of")))
                 .drop("of", "source"))
    if not sum(sizes):
        taken = spark.createDataFrame([], "source_no long, block long, times long")
    else:
        taken = drawn_blocks(documents, sources, plan).groupBy("source_no", "block").agg(F.count("*").alias("times"))
    words = F.lit(plan.block_words)
    first, end = F.col("start"), F.col("start") + F.col("size")
    parts = (described.where("size > 0")
             .select("key", "content", "source_no", "start", "size",
                     F.explode(F.sequence(F.floor(first / words), F.floor((end - 1) / words))).alias("block"))
             .withColumn("from", F.greatest("start", F.col("block") * words))
             .withColumn("n_words", F.least(end, (F.col("block") + 1) * words) - F.col("from"))
             .join(taken, ["source_no", "block"])
             .select("key", "content", (F.col("from") - F.col("start")).alias("first_word"), "n_words", "times"))
    return described.drop("source_no", "start"), parts


def mix_report(documents: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """How many words of each document the mix takes: doc_id, size, source_size, target, taken."""
    described, parts = mix_parts(documents, plan)
    taken = parts.groupBy("key", "content").agg(F.sum(F.col("n_words") * F.col("times")).alias("taken"))
    return (described.join(taken, ["key", "content"], "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mix_documents(documents: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """The mix as documents, with the columns of ``documents``.

    A document appears once for each time that any part of it is taken, with the text of the parts taken
    that often; blanks between the words of a part stay as they are. Documents of which nothing is
    taken are left out, those without words too.
    """
    _, parts = mix_parts(documents, plan)
    taken = (parts.groupBy("key", "content")
             .agg(F.array_sort(F.collect_list(F.struct("first_word", "n_words", "times"))).alias("parts"))
             .select(F.col("key").alias("part_key"), F.col("content").alias("part_content"), "parts"))
    key, content = document_key()
    schema = documents.schema
    names = [f"column_{i}" for i in range(len(schema))]  # so that no column clashes with the parts
    rows = documents.select(*[F.col(f"`{f.name}`").alias(n) for f, n in zip(schema, names)], key, content)
    rows = rows.dropDuplicates(["key", "content"]).join(
        taken, (F.col("key") == F.col("part_key")) & (F.col("content") == F.col("part_content")))
    text = names[schema.names.index("text")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            rows, out = [], []
            for i, (whole, parts) in enumerate(zip(batch.column(text).to_pylist(), batch.column("parts").to_pylist())):
                for copy in range(max(p["times"] for p in parts)):
                    rows.append(i)
                    out.append(words_between(whole, [(p["first_word"], p["n_words"]) for p in parts if p["times"] > copy]))
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(out, taken.schema.field(text).type) if n == text else taken.column(n) for n in names],
                names=schema.names)

    return in_small_batches(rows).select(*names, "parts").mapInArrow(cut, schema)


def words_between(text: str, parts: list[tuple[int, int]]) -> str:
    """The given runs of words of a text, in order; runs that follow each other stay together."""
    joined: list[list[int]] = []
    for first, n in parts:
        if joined and joined[-1][1] == first:
            joined[-1][1] += n
        else:
            joined.append([first, first + n])
    blank = np.isin(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), [ord(c) for c in BLANKS])
    inside = np.concatenate([[False], ~blank, [False]])
    starts, ends = np.flatnonzero(inside[1:-1] & ~inside[:-2]), np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    return "\n".join(text[starts[a]:ends[b - 1]] for a, b in joined)
