"""The prefix trie of conversations that are put together from the head of one and the rest of another.

A run of turns has a fingerprint (n, x), its length and a hash. Runs combine like the texts they stand for:
(n, x) and (m, y) give (n + m, x + B^n * y), modulo a prime. So the fingerprints of every prefix of a rebuilt
conversation follow from those of its base's head and its own turns, and no rebuilt conversation is written out.
Prefixes with equal fingerprints form a node. Whether their turns are really equal is checked on the stored turns
that they refer to; should two different turns ever meet in a node, the work starts again with another B.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.mixing import WORD
from encore.session import new_run_dir
from encore.sources.tables import materialize

PRIME = (1 << 31) - 1  # products of two residues fit a long
HASHES = ("x0", "x1")  # two hashes with different B
BLOCK = 4096  # turns of a conversation that are summed up at a time
ID_BLOCK = 1 << 14


@dataclass(frozen=True)
class Rebuild:
    """Conversation c begins with turns of c - c % ``family``: their number is the crc32 of c's digits % ``heads``."""

    family: int = 20
    heads: int = 4


def power(base: int, exponent: Column) -> Column:
    """``base`` to the power of ``exponent`` (below 2^31), modulo the prime."""
    result, square = F.lit(1).cast("long"), base
    for bit in range(31):
        result = result * F.when(exponent.bitwiseAND(1 << bit) == 0, F.lit(1)).otherwise(F.lit(square)) % PRIME
        square = square * square % PRIME
    return result


def joined(n: Column, x: Column, y: Column, base: int) -> Column:
    """The hash of a run of ``n`` turns with hash ``x`` that a run with hash ``y`` follows."""
    return (x + power(base, n) * y % PRIME) % PRIME


def numbered_turns(conversations: DataFrame, bases: tuple[int, int]) -> DataFrame:
    """Every turn with its ``place`` in its conversation, from 1, and the hashes of the turns up to it.

    Turns are numbered and hashed in blocks, and the blocks' fingerprints combined, so that a task never has to see
    a whole conversation.
    """
    rows = (conversations.where("conv_id IS NOT NULL")
            .select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                    F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-1 << 62)))
            .withColumn("content", F.xxhash64("role", "text")))
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("n", F.row_number().over(inside))
    own = {x: F.sum(power(b, F.col("n") - 1) * F.pmod(F.xxhash64("content", F.lit(b)), F.lit(PRIME)) % PRIME).over(so_far) % PRIME
           for x, b in zip(HASHES, bases)}
    rows = rows.withColumns(own)

    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("conv_id", "block").agg(F.max("n").alias("size"), *[F.max_by(x, "n").alias(x) for x in HASHES])
              .withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0))))
    heads = {f"head_{x}": F.coalesce(F.sum(power(b, F.col("before")) * F.col(x) % PRIME).over(earlier) % PRIME, F.lit(0))
             for x, b in zip(HASHES, bases)}
    blocks = blocks.withColumns(heads).drop("size", *HASHES)
    whole = {x: joined(F.col("before"), F.col(f"head_{x}"), F.col(x), b) for x, b in zip(HASHES, bases)}
    return (rows.join(blocks, ["conv_id", "block"])
            .select("conv_id", (F.col("before") + F.col("n")).alias("place"), "role", "text",
                    F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("words"),
                    *[c.alias(x) for x, c in whole.items()]))


def spliced(turns: DataFrame, how: Rebuild, bases: tuple[int, int]) -> tuple[DataFrame, DataFrame]:
    """The rebuilt conversations, as their prefixes.

    Returns conv_id and ``length`` of each; and for each of its prefixes but the empty one conv_id, depth, hashes, words
    of the last turn, and where that turn is stored: (of, place).
    """
    c = F.col("conv_id")
    rebuilt = (turns.groupBy("conv_id").agg(F.max("place").alias("n_own"))
               .withColumn("base", c - c % how.family)
               .withColumn("cut", (F.crc32(c.cast("string").cast("binary")) % how.heads).cast("long")))
    stored = turns.select(F.col("conv_id").alias("of"), "place", "words", *HASHES)
    # At most family * heads rows for each base.
    heads = (rebuilt.select("conv_id", "base", "cut")
             .join(stored.where(F.col("place") < how.heads), (F.col("base") == F.col("of")) & (F.col("place") <= F.col("cut")))
             .select("conv_id", F.col("place").alias("depth"), *HASHES, "words", "of", "place"))
    taken = heads.groupBy("conv_id").agg(F.max("depth").alias("taken"), *[F.max_by(x, "depth").alias(f"head_{x}") for x in HASHES])
    left_out = (stored.where(F.col("place") < how.heads)
                .select(F.col("of").alias("conv_id"), F.col("place").alias("cut"), *[F.col(x).alias(f"out_{x}") for x in HASHES]))
    zeros = {name: F.coalesce(name, F.lit(0)) for x in HASHES for name in (f"head_{x}", f"out_{x}")}
    rebuilt = (rebuilt.join(taken, "conv_id", "left").join(left_out, ["conv_id", "cut"], "left")
               .withColumns({"taken": F.coalesce("taken", F.lit(0)), **zeros}))
    # Own turns behind the cut: their prefix without the part left out, moved from place ``cut`` to ``taken``.
    moved = {}
    for x, b in zip(HASHES, bases):
        back = F.element_at(F.array(*[F.lit(pow(b, -i, PRIME)) for i in range(how.heads)]), (F.col("cut") - F.col("taken") + 1).cast("int"))
        rest = F.pmod(F.col(x) - F.col(f"out_{x}"), F.lit(PRIME)) * back % PRIME
        moved[x] = ((F.col(f"head_{x}") + rest) % PRIME).alias(x)
    own = (turns.select("conv_id", "place", "words", *HASHES).join(rebuilt, "conv_id").where(F.col("place") > F.col("cut"))
           .select("conv_id", (F.col("place") - F.col("cut") + F.col("taken")).alias("depth"), *moved.values(), "words",
                   F.col("conv_id").alias("of"), "place"))
    length = F.col("taken") + F.greatest(F.col("n_own") - F.col("cut"), F.lit(0))
    return rebuilt.select("conv_id", length.alias("length")), heads.unionByName(own)


def differing_nodes(prefixes: DataFrame, turns: DataFrame) -> DataFrame:
    """Nodes in which the stored turns that prefixes end with are not all the same.

    A turn is the end of prefixes of one node only. Texts are read for nodes that refer to several turns.
    """
    node = ["depth", *HASHES]
    refs = prefixes.groupBy("of", "place", *node).agg(F.lit(1).alias("one")).drop("one")
    several = refs.groupBy(*node).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    texts = turns.select(F.col("conv_id").alias("of"), "place", F.struct("role", "text").alias("turn"))
    return (refs.join(several, node, "left_semi").join(texts, ["of", "place"]).groupBy(*node)
            .agg(F.min("turn").alias("least"), F.max("turn").alias("most")).where("least <> most"))


def from_here_on(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` summed over each conversation's prefixes from this depth on, in blocks of depths."""
    rows = rows.withColumn("block", F.floor(F.col("depth") / BLOCK))
    inside = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("conv_id", "block").agg(*[F.sum(c).alias(c) for c in columns])
              .select("conv_id", "block", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"later_{c}") for c in columns]))
    return (rows.withColumns({c: F.sum(c).over(inside) for c in columns}).join(blocks, ["conv_id", "block"])
            .withColumns({c: F.col(c) + F.col(f"later_{c}") for c in columns}).drop("block", *[f"later_{c}" for c in columns]))


def ids_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined conv_ids of each node (owner, depth), ascending.

    Ids are first joined in blocks. A digest has to be fed in order, so a node's blocks pass through one task, but
    one after another.
    """
    blocks = (ends.groupBy("owner", "depth", F.floor(F.col("conv_id") / ID_BLOCK).alias("block"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for owner, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("owner", "depth", "ids"))):
                if node == (owner, depth):
                    digest.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (owner, depth), sha256(ids.encode())
            yield rows_of(done)
        if node:
            yield rows_of([(*node, digest.hexdigest())])

    def rows_of(done: list[tuple]) -> pa.RecordBatch:
        columns = zip(*done) if done else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                          names=["owner", "depth", "ends_sha256"])

    return (blocks.repartition("owner", "depth").sortWithinPartitions("owner", "depth", "block")
            .select("owner", "depth", "ids").mapInArrow(run, "owner long, depth long, ends_sha256 string"))


def conversation_trie(conversations: DataFrame, how: Rebuild = Rebuild()) -> DataFrame:
    """The nodes of the prefix trie of all rebuilt conversations of ``conversations`` (conv_id, turn, role, text).

    Every conversation c is rebuilt from the first turns of another (see ``Rebuild``; none if that one is missing) and
    its own turns after as many. A node is a distinct sequence of first turns, from the empty one on. Returns for each
    conv_id, the smallest conversation that begins with it; depth, its number of turns; parent_conv_id; n_convs,
    n_children and n_leaves (nodes below it, itself included, without children); saved_tokens, the words that the
    nodes below it and itself save by storing equal turns once; and ends_sha256 of the ids that end there.

    Turns are in order of ``turn``, null first; equal ones follow by role and text, so repeated rows are repeated turns.
    A null role or text is an empty one. Rows without conv_id are left out, other columns play no part, and an empty
    table gives no rows.
    """
    run = new_run_dir(conversations.sparkSession, "turn_trie")
    attempt = 0
    while True:
        bases = tuple(pow(16807, 2 * attempt + i, PRIME) for i in (1, 2))
        turns = materialize(numbered_turns(conversations, bases), posixpath.join(run, f"turns-{attempt}"))
        rebuilt, prefixes = spliced(turns, how, bases)
        rebuilt = materialize(rebuilt, posixpath.join(run, f"rebuilt-{attempt}"))
        prefixes = materialize(prefixes, posixpath.join(run, f"prefixes-{attempt}"))
        if differing_nodes(prefixes, turns).isEmpty():
            return trie_nodes(rebuilt, prefixes, run)
        attempt += 1


def trie_nodes(rebuilt: DataFrame, prefixes: DataFrame, run: str) -> DataFrame:
    """The nodes with all their figures; each is known by its smallest member, ``owner``, and its depth."""
    node = ["depth", *HASHES]
    first = rebuilt.agg(F.min("conv_id"), F.count("*")).first()
    root = rebuilt.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"),
                          F.lit(first[0]).cast("long").alias("owner"), F.lit(first[1]).alias("n_convs"))
    found = prefixes.groupBy(*node).agg(F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"))
    members = (prefixes.join(found, node).select("conv_id", "depth", "words", "owner", "n_convs").unionByName(root)
               .join(rebuilt, "conv_id").withColumn("ends", F.col("depth") == F.col("length")).drop("length"))
    members = materialize(members, posixpath.join(run, "members"))

    nodes = members.where("conv_id = owner").drop("conv_id", "ends")
    above = members.select(F.col("conv_id").alias("owner"), (F.col("depth") + 1).alias("depth"), F.col("owner").alias("parent_conv_id"))
    nodes = nodes.join(above, ["owner", "depth"], "left")
    children = (nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("owner"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count("*").alias("n_children")))
    nodes = materialize(nodes.join(children, ["owner", "depth"], "left")
                        .withColumn("n_children", F.coalesce("n_children", F.lit(0))), posixpath.join(run, "nodes"))

    # What a node adds to itself and all nodes above it is noted at its owner, whose prefixes these are.
    added = nodes.select(F.col("owner").alias("conv_id"), "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                         ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    figures = ["n_leaves", "saved_tokens"]
    noted = (members.select("conv_id", "depth", "owner").join(added, ["conv_id", "depth"], "left")
             .withColumns({c: F.coalesce(c, F.lit(0)) for c in figures}))
    totals = from_here_on(noted, figures).groupBy("owner", "depth").agg(*[F.sum(c).alias(c) for c in figures])
    ends = ids_digest(members.where("ends").select("owner", "depth", "conv_id"))
    return (nodes.join(totals, ["owner", "depth"]).join(ends, ["owner", "depth"], "left")
            .select(F.col("owner").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", *figures,
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
