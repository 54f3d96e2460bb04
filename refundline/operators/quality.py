"""Validation operators: required columns, contract casting and row screening."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundline.contracts import Contract


class MissingRequiredValue(ValueError):
    """A required column holds a NULL."""


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column, in the given order: position, column_name, null_count.

    All counts come from a single aggregation pass over ``df``.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(cols)
    ])
    return counts.select(F.inline(entries))


def assert_not_null(df: DataFrame, cols: Sequence[str]) -> None:
    """Raise naming the first listed column that holds a NULL."""
    counts = {r["column_name"]: r["null_count"] for r in null_counts(df, cols).collect()}
    for c in cols:
        if counts[c]:
            raise MissingRequiredValue(f"required column {c} holds {counts[c]} NULL value(s)")


def first_null_column(cols: Sequence[str]) -> Column:
    """Name of the first listed column that is NULL in the row, else NULL."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])


def missing_columns(cols: Sequence[str]) -> Column:
    """The listed columns that are NULL in the row, in order."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))


def cast_to_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """Select the contract's columns in order, each tried as its contract type.

    A value that does not fit becomes NULL in ``<col>`` and is reported by
    ``contract_violations``; the original is kept as ``_raw_<col>``.
    """
    cols = []
    for name, typ in contract.columns:
        src = F.col(name) if name in df.columns else F.lit(None)
        cols.append(src.try_cast(typ).alias(name))
    return df.select(*cols, *[F.col(c).alias(f"_raw_{c}") for c, _ in contract.columns if c in df.columns])


def contract_violations(cast_df: DataFrame, contract: Contract) -> Column:
    """True when a required column is NULL or a value did not fit its contract type."""
    bad = F.lit(False)
    for name, _ in contract.columns:
        raw = f"_raw_{name}"
        if raw in cast_df.columns:
            bad = bad | (F.col(raw).isNotNull() & F.col(name).isNull())
    for name in contract.required:
        bad = bad | F.col(name).isNull()
    return bad


def require_non_empty(df: DataFrame, what: str) -> None:
    """Stop a refresh when its source is empty, leaving the target untouched."""
    if df.isEmpty():
        raise ValueError(f"{what} is empty; the target is left as it is")
