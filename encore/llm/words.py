"""Words of a text and small helpers for functions that run over Arrow batches.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. Splitting the UTF-8 bytes gives exactly these words, because ``bytes.split`` knows only the
six ASCII blanks.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

BLANKS = " \t\n\v\f\r"
BLANK = re.compile(rb"\s")

_kept: dict[tuple, Any] = {}  # what this worker process keeps for further tasks of a stage


def kept_for_stage(name: tuple, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, remembered by this process until a task of another stage reads texts."""
    key = (current_stage(), name)
    if key not in _kept:
        _kept[key] = make()
    return _kept[key]


def current_stage() -> int | None:
    task = TaskContext.get()
    return task and task.stageId()


def words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").split()


def words_of(text: str, at_once: int = 1 << 20) -> Iterator[bytes]:
    """The words of a text one after another, so that those of a long text are never all held at a time."""
    coded, start = text.encode("utf-8", "surrogatepass"), 0
    while start < len(coded):
        blank = BLANK.search(coded, start + at_once)
        end = blank.start() if blank else len(coded)
        yield from coded[start:end].split()
        start = end


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; a missing text counts as an empty one."""
    return [t or "" for t in batch.column(column).to_pylist()]


def in_small_batches(documents: DataFrame) -> DataFrame:
    """``documents``, whose session from now on hands Python workers 1,000 rows at a time.

    Spark's usual 10,000 texts take several times their size on both sides of the exchange.
    """
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return documents


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 4 << 20,
           max_rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of about ``max_bytes`` of text, so memory does not follow the batch size.

    A single longer text forms a piece of its own. What tasks of other stages left in this process is freed.
    """
    for key in [key for key in _kept if key[0] != current_stage()]:
        del _kept[key]
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if i > start and (held + size > max_bytes or i - start >= max_rows):
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def with_column(batch: pa.RecordBatch, name: str, values: list) -> pa.RecordBatch:
    """The batch with one column replaced, its type kept."""
    i = batch.schema.get_field_index(name)
    arrays = list(batch.columns)
    arrays[i] = pa.array(values, type=batch.schema.field(i).type)
    return pa.RecordBatch.from_arrays(arrays, schema=batch.schema)
