"""Run a function over the texts of a DataFrame in small Arrow batches.

Python workers hold a few megabytes of text at a time, whatever the size of
Spark's own batches, so memory does not depend on how long the texts are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

CHUNK_BYTES = 4 << 20


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def all_columns(df: DataFrame) -> list[Column]:
    """The columns of ``df``, also those with a dot in their name."""
    return [F.col(quoted(c)) for c in df.columns]


def slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive (start, stop) ranges whose sizes add up to about ``most``; one large row stands alone."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield start, stop
        start = stop


def text_chunks(
    batches: Iterator[pa.RecordBatch], column: int = -1, most: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Split batches into pieces of about ``most`` bytes of text; yields each with its texts, NULL as empty text."""
    for batch in batches:
        texts = batch.column(batch.num_columns + column if column < 0 else column)
        if not len(texts):
            continue
        texts = pc.fill_null(texts, "")
        for start, stop in slices(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64), most):
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)


def map_texts(
    df: DataFrame,
    function: Callable[[pa.Array], Sequence[pa.Array]],
    fields: Sequence[StructField],
    *,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append columns computed from the column ``text``, batch by batch.

    ``function`` gets an array of texts without NULLs (NULL arrives as empty
    text) and returns one array per field.  ``keep`` names the columns to
    carry along, all by default; a new column replaces one of the same name.
    Columns travel under plain names, since Spark can't send one with a dot.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    sent = df.select(*[F.col(quoted(c)).alias(f"c{i}") for i, c in enumerate(kept)], F.col(quoted(text)).cast("string").alias("__text"))
    schema = StructType([*sent.schema.fields[:-1], *[StructField(f"new{i}", f.dataType) for i, f in enumerate(fields)]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches):
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *function(texts)], names=schema.fieldNames())

    return sent.mapInArrow(run, schema).toDF(*kept, *[f.name for f in fields])


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A list array from flat values and the number of values of each row."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z lower-cased, words parted by ASCII white space; and words per text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    offsets = split.offsets.to_numpy()
    flat = split.values.slice(offsets[0], offsets[-1] - offsets[0])
    real = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    coded = flat.filter(pa.array(real)).dictionary_encode()
    distinct = np.array(coded.dictionary.to_pylist(), object)
    hashes = pd.util.hash_array(distinct, categorize=False) if len(distinct) else np.zeros(0, np.uint64)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))[real]
    return hashes[coded.indices.to_numpy(zero_copy_only=False)], np.bincount(row, minlength=len(texts))
