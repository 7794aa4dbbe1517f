"""Run a function over a text column and add what it returns as columns."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recallspark.llm.text_batches import TextSlice, text_slices
from recallspark.session import ship_package

SliceFunction = Callable[[TextSlice], list[pa.Array]]


def with_text_columns(df: DataFrame, text: str, added: str, start: Callable[[], SliceFunction]) -> DataFrame:
    """``df`` with new columns computed from its text column, batch by batch inside the tasks.

    ``added`` is the DDL of the new columns.  ``start`` runs once per task and
    returns the function that maps a slice of documents to one Arrow array per
    new column.  Nothing is shuffled.  All input columns are kept, except one
    with the name of a new column, which the new column replaces.
    """
    ship_package(df.sparkSession)
    new = StructType.fromDDL(added)
    taken = {name.lower() for name in new.names}
    kept = [field for field in df.schema if field.name.lower() not in taken]
    names = [field.name for field in kept]

    def run(batches):
        function = start()
        for batch in batches:
            for piece in text_slices(batch.column(0)):
                rows = batch.slice(piece.first, len(piece))
                yield pa.RecordBatch.from_arrays([*rows.columns[1:], *function(piece)], [*names, *new.names])

    quoted = [df["`" + name.replace("`", "``") + "`"] for name in names]
    source = df.select(df[text].cast("string").alias("_text"), *quoted)
    return source.mapInArrow(run, StructType([*kept, *new]))


def keep_rows(df: DataFrame, text: str, judge: Callable[[DataFrame], DataFrame], condition: Column) -> DataFrame:
    """The rows of ``df`` for which ``condition`` holds on what ``judge`` adds to the text; all columns stay as they are."""
    rest = [df["`" + name.replace("`", "``") + "`"] for name in df.columns if name != text]
    packed = df.select(F.struct(F.lit(0).alias("_"), *rest).alias("_row"), df[text])
    kept = judge(packed).where(condition)
    return kept.select(*[kept[text] if name == text else kept["_row"][name].alias(name) for name in df.columns])
