"""Text measures and Arrow helpers that several operations share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
# Characters of text that one step of a Python function holds at a time.
SLICE_BYTES = 4 << 20


def n_words(text: Column) -> Column:
    """Number of words of a text; a NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_bytes(text: Column) -> Column:
    """The text's UTF-8 bytes; a NULL text has none."""
    return F.coalesce(text, F.lit("")).cast("binary")


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``rows`` is called so."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of about ``limit`` bytes, one row at least.

    A batch is limited in rows, not bytes, so a run of very long texts could
    otherwise need many times the usual memory at once.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        step = max(1, batch.num_rows * limit // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)
