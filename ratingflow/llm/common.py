"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingflow.sources.storage import fresh_dir

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows handled at a time inside a task: long texts then never pile up in a Python worker.
SLICE_ROWS = 256


class Memory(dict):
    """Results of ``make`` by key, for a worker that meets the same keys again and again.

    ``weigh`` estimates the bytes that a key and its result take.  When new results take
    ``budget`` bytes, the older ones go, except those used since: frequent keys stay, and
    memory is bounded by twice the budget.  A result of more than a thousandth of it isn't kept.
    """

    def __init__(self, make: Callable, budget: int, weigh: Callable[..., int]):
        super().__init__()
        self.make, self.budget, self.weigh = make, budget, weigh
        self.older, self.used = {}, 0

    def __missing__(self, key):
        found = self.older.get(key)
        if found is None:
            found = self.make(key)
        size = self.weigh(key, found)
        if size * 1000 > self.budget:
            return found
        if self.used + size > self.budget:
            self.older, self.used = dict(self), 0
            self.clear()
        self.used += size
        self[key] = found
        return found


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps start from the files, so neither a lost executor nor a second use of
    the table repeats the work before it.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)  # texts take a third less than by default
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text of a row, a null one as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def map_columns(
    df: DataFrame, make: Callable[[], Callable[..., Sequence[Sequence]]], schema: str | StructType
) -> DataFrame:
    """Rows of ``df`` turned into rows of ``schema`` by plain Python, slice by slice.

    ``make`` is called once per task and returns a function that takes one list per
    column of ``df`` and returns one sequence per column of ``schema``.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, apply = to_arrow_schema(fields), make()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                columns = apply(*(c.to_pylist() for c in part.columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow
                )

    return df.mapInArrow(task, fields)
