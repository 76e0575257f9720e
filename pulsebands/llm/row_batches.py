"""Per-row Python work on a few columns, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Rows turned into Python objects at a time; a worker holds these and one Arrow batch.
SLICE_ROWS = 256
# Large rows are taken in shorter slices, as Python objects need several times the bytes of their batch.
SLICE_BYTES = 8 * 1024 * 1024


def map_rows(
    df: DataFrame,
    inputs: list[str],
    function: Callable[..., tuple],
    made: str,
    setup: Callable[[], tuple] = tuple,
) -> DataFrame:
    """``df`` with the columns ``inputs`` replaced by those that ``function`` makes of them, row by row.

    ``made`` lists the new columns with their types. ``function`` gets the
    row's inputs and then what ``setup`` returned, which runs once in each
    task. Other columns are passed on, unless a new one has their name.
    """
    return map_slices(df, inputs, lambda columns, *extra: zip(*(function(*row, *extra) for row in zip(*columns))), made, setup)


def map_slices(
    df: DataFrame,
    inputs: list[str],
    function: Callable[..., Iterable],
    made: str,
    setup: Callable[[], tuple] = tuple,
) -> DataFrame:
    """Like ``map_rows``, for a ``function`` that takes a list of columns of some rows and returns the new columns."""
    new = T.StructType.fromDDL(made)
    passed = [f for f in df.schema.fields if f.name not in inputs and f.name not in new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = list(to_arrow_schema(new))
        extra = setup()
        for batch in batches:
            rows = max(1, min(SLICE_ROWS, SLICE_BYTES * batch.num_rows // max(1, batch.nbytes)))
            for start in range(0, batch.num_rows, rows):
                columns = batch.slice(start, rows).columns
                made_here = function([c.to_pylist() for c in columns[len(passed) :]], *extra)
                arrays = columns[: len(passed)] + [pa.array(values, field.type) for values, field in zip(made_here, types)]
                yield pa.RecordBatch.from_arrays(arrays, sent.names)

    # Columns are sent under numbers, as some names cannot be; they get theirs back afterwards.
    sent = T.StructType([T.StructField(f"c{k}", f.dataType, f.nullable) for k, f in enumerate(passed + new.fields)])
    columns = [F.col(f"`{f.name}`").alias(f"c{k}") for k, f in enumerate(passed)]
    columns += [F.col(f"`{c}`").alias(f"i{k}") for k, c in enumerate(inputs)]
    return df.select(*columns).mapInArrow(run, sent).toDF(*[f.name for f in passed], *new.names)
