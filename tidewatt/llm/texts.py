"""Text batches stored as flat UTF-8 buffers, and helpers for computing Spark columns from them."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tidewatt.llm.arrays import find_flagged_runs, list_array, slice_by_size

# Limit the text a task processes at once, since index arrays use about 20x the memory of the text itself.
BATCH_BYTES = 2 * 1024 * 1024


def build_byte_mask(byte_values: Iterable[int]) -> bytes:
    """Build a translation table that maps the given byte values to 1 and all others to 0."""
    included = set(byte_values)
    return bytes(value in included for value in range(256))


NOT_WHITESPACE = build_byte_mask(set(range(256)) - set(b" \t\n\v\f\r"))


@dataclass(frozen=True)
class TextBatch:
    """Texts concatenated into one buffer, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBatch":
        """Create a batch from an Arrow string or binary array with no nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.bounds.tolist()))

    def lower(self) -> "TextBatch":
        """Return a batch with ASCII letters lowercased."""
        return TextBatch(self.data.lower(), self.bounds)

    def flags(self, byte_mask: bytes) -> np.ndarray:
        """Return a boolean array marking the bytes selected by a ``build_byte_mask`` table."""
        return np.frombuffer(self.data.translate(byte_mask), dtype=bool)

    def cut_at(self, offsets: np.ndarray) -> pa.Array:
        """Return a zero-copy Arrow array of the bytes between consecutive offsets."""
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def words(self, byte_mask: bytes = NOT_WHITESPACE) -> "Words":
        """Split each text into words, defined as maximal runs of bytes selected by ``byte_mask``."""
        return Words(self, *find_flagged_runs(self.flags(byte_mask), self.bounds))


@dataclass(frozen=True)
class Words:
    """Byte ranges of the words in a batch. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.texts.data)
        )
        return self.texts.cut_at(offsets).take(np.arange(0, 2 * len(self), 2))

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index into them."""
        encoded = self.spellings().dictionary_encode()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            encoded.indices.to_numpy(),
        )


def join_words(words: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Join each row's words with a single space."""
    return pc.binary_join(list_array(bounds, words), pa.scalar(b" ", words.type))


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts totaling up to ``BATCH_BYTES``. A longer text gets its own slice."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, BATCH_BYTES)


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def map_text_batches(
    make_batch_fn: Callable[[], Callable[..., pa.Array]],
    result_type: str,
    text: Column | str,
    *extra_columns: Column,
) -> Column:
    """Compute a column with one value per text using an Arrow UDF.

    Each task calls ``make_batch_fn`` once. The returned function receives a size-limited ``TextBatch``
    and the corresponding rows of ``extra_columns``.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            texts, *extra_arrays = batch.flatten()
            for rows in iter_batch_slices(texts):
                yield batch_fn(
                    TextBatch.of(texts[rows]), *(array[rows] for array in extra_arrays)
                ).cast(arrow_type)

    arguments = [
        column.alias(f"_{index}")
        for index, column in enumerate([text_bytes(text), *extra_columns])
    ]
    return F.arrow_udf(process_batches, spark_type)(F.struct(*arguments))


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it only once and replacing columns with the same names."""
    field_names = {
        name.lower() for name in df.select(struct_column).schema[0].dataType.names
    }
    retained_columns = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*retained_columns, F.inline(F.array(struct_column)))


def document_key() -> list[Column]:
    """Return the ``doc`` and ``variant`` columns, which identify and order documents despite null or duplicate IDs.

    Null IDs sort last. Rows with the same ID but different texts are distinct documents, ordered by
    text hash. Rows with the same ID and text are the same document.
    """
    max_id = F.lit(int(np.iinfo(np.int64).max))
    doc = F.coalesce(F.col("doc_id").cast("long"), max_id)
    return [doc.alias("doc"), F.xxhash64(text_bytes()).alias("variant")]


def rewrite_texts(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that modifies ``text`` or drops rows, returning only the columns of ``documents``.

    Columns added by the transform cannot collide with the input columns. ``n_chars``, if present, is
    recomputed for rows whose text length changed.
    """
    metadata = F.struct("*").withField("text", F.lit(""))
    wrapped = documents.select(
        "doc_id", "text", F.length("text").alias("old_length"), metadata.alias("row")
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(length != F.col("old_length"), length).otherwise(
                F.col("row.n_chars")
            ),
        )
    return transform(wrapped).select(row.alias("row")).select("row.*")
