"""Computing columns from texts in Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_INPUT = "__bytes"
_ROWS_AT_ONCE = 256


def with_computed(rows: DataFrame, text: Column, schema: str,
                  compute: Callable[..., tuple], *more: Column) -> DataFrame:
    """``rows`` with the columns of ``schema``, computed from one text each.

    ``compute`` gets the text's UTF-8 bytes, or None, and the values of
    ``more``, and returns a value for every column of ``schema``. The work is a narrow map: no shuffle, and a
    worker holds a small slice of rows at a time.
    """
    added = StructType.fromDDL(schema)
    kept = [c for c in rows.columns if c not in added.names]
    source = rows.select(*[F.col(f"`{c}`") for c in kept], text.cast("binary").alias(_INPUT),
                         *[c.alias(f"{_INPUT}{i}") for i, c in enumerate(more)])
    out = StructType(source.schema.fields[:len(kept)] + added.fields)
    kinds = [to_arrow_type(f.dataType) for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(start, _ROWS_AT_ONCE)
                values = zip(*part.columns[len(kept):])
                results = [compute(*(v.as_py() for v in row)) for row in values]
                new = [pa.array(column, kind) for column, kind in zip(zip(*results), kinds)]
                yield pa.RecordBatch.from_arrays(part.columns[:len(kept)] + new, names=out.names)

    return source.mapInArrow(run, out)
