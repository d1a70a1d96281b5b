"""New columns computed in Python from a text column, in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PART_BYTES = 1 << 21


def add_text_columns(frame: DataFrame, column: str, compute: Callable[..., Sequence[Sequence]], new: str,
                     also: Sequence[str] = (), keep: Sequence[str] | None = None) -> DataFrame:
    """``frame`` with the columns that ``compute`` returns.

    ``compute`` gets the texts of some rows as a list, and a list for each
    column of ``also``; it returns a list for each new column.  ``new`` names
    these and their types as in a schema string.  A part of a batch holds
    about 2 MB of text, or one longer text.  The result has the columns of
    ``keep`` (all if not given); new columns replace those of the same name.
    """
    fields = StructType.fromDDL(new).fields
    names = {f.name for f in fields}
    kept = [c for c in (frame.columns if keep is None else keep) if c not in names]
    schema = StructType([*(frame.schema[c] for c in kept), *fields])
    types = [f.type for f in to_arrow_schema(schema)][len(kept) :]
    needed = list(dict.fromkeys([*kept, column, *also]))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.names.index
            for part in parts(batch, at(column)):
                found = compute(part.column(at(column)).to_pylist(), *(part.column(at(c)).to_pylist() for c in also))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(at(c)) for c in kept), *(pa.array(x, t) for x, t in zip(found, types))],
                    schema.names)

    return frame.select(*(frame[c] for c in needed)).mapInArrow(each, schema)


def parts(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch, about PART_BYTES of text at a time."""
    if not batch.num_rows:
        return
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    ends = np.flatnonzero(np.diff(size // PART_BYTES)) + 1
    for begin, end in zip([0, *ends.tolist()], [*ends.tolist(), batch.num_rows]):
        yield batch.slice(begin, end - begin)
