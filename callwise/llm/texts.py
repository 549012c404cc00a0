"""Helpers shared by the text jobs: Arrow batches of texts in, columns out."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callwise.session import work_dir

ARROW_TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
    "array<bigint>": pa.list_(pa.int64()),
}
BYTES_AT_ONCE = 2 << 20
_WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: runs of letters and digits, only A-Z in lower
    case; every character beyond ASCII counts as a letter."""
    return text.translate(_WORD_BYTES).split()


def utf8(column: str):
    """The UTF-8 bytes of a text column; null counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder under the shared work folder and read back,
    so that later steps do not compute it again, even after losing executors."""
    path = f"{work_dir(df.sparkSession)}/callwise/texts/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, text_at: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of about BYTES_AT_ONCE bytes of text; a text
    longer than that ends its part."""
    sizes = pc.binary_length(batch.column(text_at)).to_numpy(zero_copy_only=False).astype(np.int64)
    before = np.cumsum(sizes) - sizes
    starts = np.flatnonzero(np.diff(before // BYTES_AT_ONCE, prepend=-1))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows]):
        yield batch.slice(start, end - start)


def map_texts(df: DataFrame, keep: list[str], text_col: str, fields: dict[str, str],
              function: Callable[..., dict], also: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns of ``df`` plus the columns ``function`` makes of each text.

    ``function`` gets a list of UTF-8 texts, and one list for each column in
    ``also``, and returns one sequence per name in ``fields`` (name to Spark
    type).  Only the columns named are read, in Arrow batches that are worked
    off in parts of a few megabytes, so memory does not grow with the texts'
    lengths, but for that of a single text.
    """
    schema = T.StructType([df.schema[c] for c in keep])
    for name, kind in fields.items():
        schema = schema.add(name, T.StructType.fromDDL(f"x {kind}")[0].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, len(keep)):
                made = function(*(c.to_pylist() for c in batch.columns[len(keep):]))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:len(keep)], *(made[n] if isinstance(made[n], pa.Array) else pa.array(made[n], ARROW_TYPES[k])
                                                      for n, k in fields.items())],
                    names=schema.names)

    return df.select(*keep, utf8(text_col), *also).mapInArrow(run, schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                    max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled texts as (text, label), chosen by a hash of the id.

    Up to half of them come from each of the labels 0 and 1, so that a rare
    label is still well covered.  Rows without a label or an id are left out.
    The chosen ids are broadcast: their number is bounded by ``max_rows``.
    """
    known = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
             .groupBy(id_col).agg(F.max(label_col).cast("double").alias("label")))
    chosen = [known.where(F.col("label") == label).orderBy(F.xxhash64(id_col), id_col).limit(max_rows // 2)
              for label in (0, 1)]
    return (docs.select(id_col, F.col(text_col).alias("text"))
            .join(F.broadcast(chosen[0].union(chosen[1])), id_col).select("text", "label"))
