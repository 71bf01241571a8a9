"""Running a per-row Python kernel over a DataFrame with ``mapInArrow``.

The kernel sees one input row as a dict and returns the output rows it
produces (none, one or many).  Output is cut into Arrow batches by rows and by
bytes, so a large raster travels alone, without being copied, and no batch
nears Arrow's 2 GiB column limit.  Input batches are cut by bytes too (unless
the session sets its own bound) and turned into Python objects a few rows at a
time, so a batch of large files never sits in a worker as Python objects at
once.  Only the columns the caller selects travel
to Python; filters and projections must come before this step, because
Catalyst cannot push them through it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from docintake.session import ship_package

MAX_BATCH_ROWS = 256
MAX_BATCH_BYTES = 4 << 20

# Input batches carry whole file bodies; unless the session bounds them itself,
# they are cut at this many bytes so a batch of large files fits a worker.
INPUT_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
INPUT_BATCH_BYTES = 64 << 20
# Rows are turned into Python objects this many at a time, not a batch at once.
ROW_CHUNK = 16


def _size(row: dict) -> int:
    n = 0
    for v in row.values():
        if isinstance(v, (bytes, bytearray, memoryview)):
            n += len(v)
        elif isinstance(v, dict):
            n += _size(v)
        elif isinstance(v, str):
            n += len(v)
    return n


def _single(value, kind: pa.DataType) -> pa.Array:
    """An array of one value; bytes stay where they are."""
    if value is not None and pa.types.is_binary(kind):
        ends = pa.array([0, len(value)], pa.int32()).buffers()[1]
        return pa.Array.from_buffers(kind, 1, [None, ends, pa.py_buffer(value)])
    if value is not None and pa.types.is_struct(kind):
        return pa.StructArray.from_arrays([_single(value.get(f.name), f.type) for f in kind], fields=list(kind))
    return pa.array([value], kind)


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    if len(rows) == 1:
        return pa.RecordBatch.from_arrays([_single(rows[0].get(f.name), f.type) for f in schema], schema=schema)
    return pa.RecordBatch.from_pylist(rows, schema=schema)


def _run(batches: Iterator[pa.RecordBatch], kernel: Callable, schema: pa.Schema,
         state: dict, each: str | None = None) -> Iterator[pa.RecordBatch]:
    out: list[dict] = []
    size = 0
    for batch in batches:
        for start in range(0, batch.num_rows, ROW_CHUNK):
            for row in batch.slice(start, ROW_CHUNK).to_pylist():
                for result in kernel(row, state):
                    n = _size(result)
                    for asked in row[each] if each else ({},):
                        if out and size + n > MAX_BATCH_BYTES:
                            yield _batch(out, schema)
                            out, size = [], 0
                        out.append(result | asked)
                        size += n
                        if len(out) >= MAX_BATCH_ROWS or size >= MAX_BATCH_BYTES:
                            yield _batch(out, schema)
                            out, size = [], 0
                    del result  # a large image is not kept while the next one is computed
    if out:
        yield _batch(out, schema)


def map_rows(df: DataFrame, kernel: Callable[[dict, dict], Iterable[dict]], schema: T.StructType,
             each: str | None = None) -> DataFrame:
    """Apply ``kernel(row, state)`` to every row; ``state`` is a per-task dict for caches.

    A kernel that yields its rows has only one of them in memory at a time.
    ``each`` names an array of structs in the input: every row that comes from
    an input row is returned once per element, with the element's fields.
    """
    if each:
        schema = T.StructType([*schema, *df.schema[each].dataType.elementType])
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(INPUT_BATCH_KEY, None) is None:
        spark.conf.set(INPUT_BATCH_KEY, str(INPUT_BATCH_BYTES))
    arrow_schema = to_arrow_schema(schema, timestamp_utc=False)

    def run(batches):
        return _run(batches, kernel, arrow_schema, {}, each)

    return df.mapInArrow(run, schema)


class LastValueCache:
    """Remembers the most recent key's value: rows of one file arrive together."""

    def __init__(self, state: dict, name: str):
        self.slot = state.setdefault(name, [None, None])

    def get(self, key, compute: Callable):
        if self.slot[0] != key or self.slot[1] is None:
            self.slot[0] = key
            try:
                self.slot[1] = ("ok", compute())
            except Exception as exc:
                self.slot[1] = ("error", exc)
        return self.slot[1]
