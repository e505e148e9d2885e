"""Token files: a corpus as flat unsigned integers with 64-bit document offsets.

A data set is a folder of shards, each holding a run of documents in ascending doc_id order:

* ``<shard>.ids``: the token ids of all its documents, one after another, as little-endian unsigned
  integers of 2 bytes (vocabularies up to 65,536) or 4 bytes;
* ``<shard>.offsets``: little-endian 64-bit integers, the shard's document ids followed by the
  position of each document's first token in the shard and the shard's token count;
* ``manifest/``: a Parquet table with one row per shard, in order, with the number of tokens before
  the shard. These bases are prefix sums over the shards, so no task needs to see another's tokens.

Readers map the files into memory and touch only the documents they need. A file belongs to the data
set only if the manifest names it: a task that is run again writes a file of its own.
"""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.tokens import text_encoder, vocabulary_size
from encore.llm.words import chunks, in_small_batches, texts

SHARD_SCHEMA = "shard long, file string, width int, n_docs long, n_tokens long"
TOKEN_SCHEMA = "doc_id long, start long, ids binary"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path behind a URI or local path."""
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), os.path.abspath(path))


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``documents`` (doc_id, text) into a token data set at ``path``, a new shared folder.

    Each document's ids are followed by ``end_id``; a null or empty text gives only that id. Rows with
    equal doc_id stay separate documents, rows without doc_id come first and get -1. Other columns
    play no part. An empty table gives an empty manifest.
    """
    width = 2 if max(vocabulary_size(tokenizer), end_id + 1) <= 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(path)
        store.create_dir(folder, recursive=True)
        encoder = text_encoder(tokenizer, f"<u{width}")
        end = encoder.pack([end_id])
        name, doc_ids, lengths = uuid.uuid4().hex, [], []
        first = None
        for batch in chunks(batches):
            if first is None:
                first = batch.column("shard")[0].as_py()
                out = store.open_output_stream(f"{folder}/{name}.ids")
            for text in texts(batch):
                ids = encoder.encode(text) + end
                out.write(ids)
                lengths.append(len(ids) // width)
            doc_ids.extend(batch.column("doc_id").fill_null(-1).to_pylist())
        if first is None:
            return
        out.close()
        offsets = np.concatenate([np.array(doc_ids, "<i8"), [0], np.cumsum(lengths)]).astype("<i8")
        with store.open_output_stream(f"{folder}/{name}.offsets") as index:
            index.write(offsets.tobytes())
        yield pa.RecordBatch.from_pydict({"shard": [first], "file": [name], "width": pa.array([width], pa.int32()),
                                          "n_docs": [len(lengths)], "n_tokens": [int(offsets[-1])]})

    ordered = (in_small_batches(documents).select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .withColumn("shard", F.spark_partition_id().cast("long")))
    shards = ordered.mapInArrow(write, SHARD_SCHEMA)
    written = posixpath.join(path, "shards")
    shards.write.parquet(written)
    # One row per shard: the prefix sum is over file sizes, not over documents.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (documents.sparkSession.read.schema(SHARD_SCHEMA).parquet(written)
     .withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
     .write.parquet(posixpath.join(path, "manifest")))


def map_file(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """The integers of a file, mapped into memory where the store allows it."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r") if os.path.getsize(path) else np.zeros(0, dtype)
    with store.open_input_file(path) as source:
        return np.frombuffer(source.read_buffer(), dtype=dtype)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token data set: doc_id, start (tokens before it), ids (unsigned 32-bit)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(path)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            n = shard["n_docs"]
            index = map_file(store, f"{folder}/{shard['file']}.offsets", "<i8")
            tokens = map_file(store, f"{folder}/{shard['file']}.ids", f"<u{shard['width']}")
            doc_ids, offsets = index[:n], index[n:]
            at = 0
            while at < n:  # about 2 million tokens at a time, at least one document
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + (2 << 20))) - 1)
                to = min(to, n)
                ids = [tokens[a:b].astype("<u4").tobytes() for a, b in zip(offsets[at:to], offsets[at + 1:to + 1])]
                yield pa.RecordBatch.from_pydict({"doc_id": np.array(doc_ids[at:to]),
                                                  "start": shard["base"] + np.array(offsets[at:to]),
                                                  "ids": pa.array(ids, pa.binary())})
                at = to

    manifest = spark.read.schema(f"{SHARD_SCHEMA}, base long").parquet(posixpath.join(path, "manifest"))
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartition(width).mapInArrow(read, TOKEN_SCHEMA)
