"""Utilities for processing text with NumPy in size-bounded batches and splitting it into words."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.functions.columns import as_column, quote_columns

# Arrays derived from a text batch use roughly ten times as much memory as the batch itself.
BATCH_BYTES = 2 * 2**20


def text_or_empty(text_col: str | Column = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(as_column(text_col), lit(""))


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence[np.ndarray | pa.Array]],
    result_ddl: str,
    keep: Sequence[str | Column] = ("doc_id",),
    text_col: str | Column = "text",
) -> DataFrame:
    """Return the ``keep`` columns, followed by the columns that ``func`` computes from the text.

    ``func`` receives complete, non-null texts in batches of about ``BATCH_BYTES`` and returns one
    array per field in ``result_ddl``. A 2-D array becomes a list column.
    """
    source_df = df.select(*quote_columns(keep), text_or_empty(text_col).alias("_text"))
    result_schema = StructType.fromDDL(result_ddl)
    output_schema = StructType(source_df.schema.fields[:-1] + result_schema.fields)
    names = output_schema.names
    types = to_arrow_schema(result_schema).types

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "_text"):
            *passthrough_cols, texts = batch.columns
            results = [
                _to_arrow(*field) for field in zip(func(texts), types, strict=True)
            ]
            yield pa.record_batch(passthrough_cols + results, names=names)
        release_memory()

    return source_df.mapInArrow(map_batches, output_schema)


def bounded_batches(
    batches: Iterator[pa.RecordBatch], text_col: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``BATCH_BYTES`` of text, excluding its first row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[text_col]).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(find_run_boundaries(end_offsets // BATCH_BYTES)):
            yield batch.slice(start, stop - start)


def release_memory() -> None:
    """Release unused memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    # NumPy and the tokenizers library use the same allocator as this pool.
    pa.system_memory_pool().release_unused()


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter that lazily evaluates and caches ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain data of a fixed size, such as a vocabulary.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a text batch, split on ASCII whitespace.

    Text ``n`` consists of ``vocabulary[codes[offsets[n]:offsets[n + 1]]]``. Words repeat often, so
    processing the vocabulary is much cheaper than processing the full texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty token.
        is_word = codes != pc.index(encoded.dictionary, "").as_py()
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(tokens.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, codes[is_word], offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return arrays of text index, word code and term frequency, sorted by text and code."""
        packed_keys, frequencies = np.unique(
            self.owners << 32 | self.codes, return_counts=True
        )
        return packed_keys >> 32, packed_keys & 0xFFFFFFFF, frequencies


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the strings, and the offset of each string."""
    joined = "".join(strings.to_numpy(zero_copy_only=False)).encode("utf-32-le")
    return np.frombuffer(joined, "<u4"), lengths_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


def normalize_letters(texts: pa.Array) -> pa.Array:
    """Lowercase letters, keep combining marks, and replace all other characters with spaces."""
    code_points, offsets = to_code_points(texts)
    lookup_table = np.bincount(code_points).astype("<u4")
    for code_point in np.flatnonzero(lookup_table):
        is_letter = unicodedata.category(chr(code_point))[0] in "LM"
        lookup_table[code_point] = ord(chr(code_point).lower()[0] if is_letter else " ")
    joined = lookup_table[code_points].tobytes().decode("utf-32-le")
    return pa.array(
        [joined[start:stop] for start, stop in pairwise(offsets)], pa.string()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit integers one-to-one to pseudorandom values using the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def find_run_boundaries(*columns: np.ndarray) -> list[int]:
    """Return the start index of each run of equal rows, followed by the end of the last run."""
    row_count = len(columns[0])
    is_boundary = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return (
        [0, *(np.flatnonzero(is_boundary) + 1).tolist(), row_count] if row_count else []
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` between consecutive offsets. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_list_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list column. Null lists are treated as empty."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return pc.list_flatten(column).to_numpy(), lengths_to_offsets(lengths)


def _to_arrow(values: np.ndarray | pa.Array, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, np.ndarray) and values.ndim == 2:
        values = to_list_array(
            values.ravel(), np.arange(len(values) + 1) * values.shape[1]
        )
    return pa.array(values).cast(data_type)
