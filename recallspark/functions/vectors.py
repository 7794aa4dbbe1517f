"""Column expressions for embedding vectors.

A vector table stores the ID first and then the coordinates by position
(``v01 .. v64``).  Everything here is a plain Spark column expression, so it
stays inside whole-stage code generation and is pushed to the scan where
Catalyst can.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_DIM = 64
INF = float("inf")


def split_wide(df: DataFrame, dim: int = DEFAULT_DIM) -> tuple[str, list[str]]:
    """Name the ID column and the ``dim`` coordinate columns of a wide table, by position."""
    cols = df.columns
    if len(cols) < dim + 1:
        raise ValueError(
            f"a vector table needs an ID column and {dim} coordinates; got {len(cols)} columns"
        )
    return cols[0], cols[1 : dim + 1]


# The checks over many coordinate columns are written as one SQL expression:
# Catalyst parses it in a single call instead of one driver round trip per
# column and operator, and the resulting plan is the same.


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _finite_sql(name: str) -> str:
    c = _quoted(name)
    return f"({c} IS NOT NULL AND abs({c}) < CAST('Infinity' AS DOUBLE))"


def _bad_sql(name: str) -> str:
    c = _quoted(name)
    return f"({c} IS NULL OR NOT (abs({c}) < CAST('Infinity' AS DOUBLE)))"


def _any_null_sql(cols: Sequence[str]) -> str:
    return "(" + " OR ".join(f"{_quoted(c)} IS NULL" for c in cols) + ")" if cols else "false"


def all_finite(cols: Sequence[str]) -> Column:
    return F.expr(" AND ".join(_finite_sql(c) for c in cols) if cols else "true")


def vector_from_columns(cols: Sequence[str]) -> Column:
    """The coordinates as one ``array<float>`` in column order."""
    return F.expr("array(" + ", ".join(f"CAST({_quoted(c)} AS FLOAT)" for c in cols) + ")")


def valid_vector(vec: Column, dim: int = DEFAULT_DIM) -> Column:
    """An array column holds exactly ``dim`` non-null finite values."""
    return (F.size(vec) == dim) & F.forall(vec, lambda x: x.isNotNull() & (F.abs(x) < F.lit(INF)))


def to_vectors(
    df: DataFrame,
    dim: int = DEFAULT_DIM,
    vector_col: str | None = None,
    id_col: str | None = None,
) -> DataFrame:
    """Split wide rows into ``(<id>, vector array<float>)``, keeping only valid vectors.

    With ``vector_col`` the input already carries an array column; otherwise the
    first column is the ID and the next ``dim`` columns are the coordinates.
    Rows with a null, NaN or infinite coordinate, or with a vector of the wrong
    length, are dropped here; :func:`bad_vector_rows` lists them.
    """
    if vector_col is not None:
        ident = id_col or next(c for c in df.columns if c != vector_col)
        vec = F.col(vector_col).cast("array<float>")
        return df.select(F.col(ident), vec.alias("vector")).where(valid_vector(F.col("vector"), dim))
    ident, coords = split_wide(df, dim)
    if id_col is not None:
        ident = id_col
    return df.where(all_finite(coords)).select(F.col(ident), vector_from_columns(coords).alias("vector"))


def bad_vector_rows(df: DataFrame, source: str, dim: int = DEFAULT_DIM) -> DataFrame:
    """Rows of a wide vector table that cannot be searched, with the reason.

    ``reason`` is ``null_coordinate`` when any coordinate is null, else
    ``not_finite``; ``bad_count`` counts null, NaN and infinite coordinates and
    ``first_bad`` is the 1-based position of the first one.
    """
    ident, coords = split_wide(df, dim)
    bad = [_bad_sql(c) for c in coords]
    bad_count = F.expr(" + ".join(f"CAST({b} AS INT)" for b in bad))
    first_bad = F.expr("coalesce(" + ", ".join(f"CASE WHEN {b} THEN {i + 1} END" for i, b in enumerate(bad)) + ")")
    return df.where(~all_finite(coords)).select(
        F.lit(source).alias("source"),
        F.col(ident).cast("string").alias("id"),
        F.when(F.expr(_any_null_sql(coords)), F.lit("null_coordinate")).otherwise(F.lit("not_finite")).alias("reason"),
        bad_count.cast("int").alias("bad_count"),
        first_bad.cast("int").alias("first_bad"),
    )


def vector_status(coords: Sequence[str]) -> Column:
    """One status per row: ``null_coordinate``, ``not_finite``, ``valid_zero`` or ``valid``."""
    all_zero = F.expr(" AND ".join(f"{_quoted(c)} = 0" for c in coords) if coords else "true")
    return (
        F.when(F.expr(_any_null_sql(coords)), F.lit("null_coordinate"))
        .when(~all_finite(coords), F.lit("not_finite"))
        .when(all_zero, F.lit("valid_zero"))
        .otherwise(F.lit("valid"))
    )


def squared_l2(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two arrays, widened to double and added in position order.

    This is the exact definition every search in the library reproduces; the
    vectorised kernels agree with it bit for bit.
    """
    diffs = F.zip_with(
        a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double"))
    )
    return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda s, x: s + x)
