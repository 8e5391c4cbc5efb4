"""Read delivered text files of any size in parallel, with the same parsing rules as small files.

Each file is divided into *splits* at record boundaries. Each split is prefixed with a copy of the
header and parsed like a small file. The bytes are read three times (to plan splits, to validate and
to load), but are never shuffled or cached.
"""

import codecs
import io
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    when,
)

from loadbay import storage
from loadbay.formats.text_parts import TextFraming, read_byte_range
from loadbay.functions.columns import quote_columns
from loadbay.sources.files import repartition_files
from loadbay.sources.records import HeaderRule, Layout, explode_records, parse_files
from loadbay.sources.text_layouts import Delimited, TextLayout
from loadbay.tasks import flat_map
from loadbay.workspace import stage

SPLIT_BYTES = 8 * 2**20

_SPLIT_COLUMNS = ["_head", "_start", "_stop"]
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class StoredText:
    """Text files that have been split and validated. Create an instance with :meth:`check`."""

    layout: TextLayout
    file_columns: Sequence[str]
    parts: DataFrame

    @classmethod
    def check(
        cls,
        files_df: DataFrame,
        layout: TextLayout,
        staging_dir: str,
        header_rule: HeaderRule | None = None,
        part_bytes: int = SPLIT_BYTES,
    ) -> "StoredText":
        """Validate the file at each row's unique ``path``, writing results to ``staging_dir``."""
        if not is_splittable(layout):
            raise ValueError(
                "only text in UTF-8 or a one-byte encoding can be read in parts"
            )
        split_layout = replace(layout, skip_rows=0, skip_footer=0)
        parsed_df = parse_files(
            _fetch_splits(_cut(files_df, _framing(layout), part_bytes)), split_layout
        )
        unclosed_quote_error = when(isnull("_stop"), "a quote stays open")
        parsed_df = parsed_df.withColumn(
            "error", coalesce(unclosed_quote_error, "error")
        )
        results_df = (header_rule.apply(parsed_df) if header_rule else parsed_df).drop(
            "content", "header", "pieces"
        )

        file_window = Window.partitionBy("path").orderBy("_start")
        full_window = file_window.rowsBetween(*_UNBOUNDED_FRAME)
        preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
        window_cols = {
            "error": first("error", ignorenulls=True).over(full_window),
            "_before": coalesce(F.sum("record_count").over(preceding_window), lit(0)),
        }
        return cls(
            split_layout,
            files_df.columns,
            stage(results_df.withColumns(window_cols), staging_dir),
        )

    def verdicts(self) -> DataFrame:
        """Return one row per file with its ``record_count`` and ``error`` (null if valid)."""
        return self.parts.groupBy(*quote_columns(self.file_columns), "error").agg(
            F.sum("record_count").alias("record_count")
        )

    def records(self, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
        """Return the records of the valid files, in the same format as ``explode_records``."""
        valid_df = self.parts.where(isnull("error")).drop("error", "record_count")
        parsed_df = parse_files(_fetch_splits(valid_df), self.layout).drop(
            *_SPLIT_COLUMNS
        )
        records_df = explode_records(parsed_df, self.layout, columns)
        record_no = col("_before") + col("record_no")
        return records_df.withColumn("record_no", record_no).drop("_before")


def is_splittable(layout: Layout) -> bool:
    """Return whether line endings, separators and quotes can be located without decoding."""
    if not isinstance(layout, TextLayout):
        return False
    framing = _framing(layout)
    encoding = codecs.lookup(layout.encoding).name
    is_ascii_compatible = encoding in ("utf-8", "ascii") or encoding.startswith(
        ("iso8859", "cp125")
    )
    return (
        is_ascii_compatible and len(framing.separator) <= 1 and len(framing.quote) <= 1
    )


def _framing(layout: TextLayout) -> TextFraming:
    is_quoted = isinstance(layout, Delimited) and layout.quote
    special_chars = (layout.separator, layout.quote) if is_quoted else ()
    has_header = layout.names is None or layout.ignore_header
    encoded_chars = (char.encode(layout.encoding) for char in special_chars)
    return TextFraming(layout.skip_rows, layout.skip_footer, has_header, *encoded_chars)


def _cut(files_df: DataFrame, framing: TextFraming, part_bytes: int) -> DataFrame:
    """Return one row per split, with ``_head``, ``_start`` and ``_stop``.

    ``_stop`` is null if the split has an unclosed quote.
    """

    def plan_ranges(path: str) -> Iterator[tuple]:
        with io.BufferedReader(storage.open_file(path)) as stream:
            header, start, stop = framing.body(stream)
        for offset in range(start, max(stop, start + 1), part_bytes):
            yield header, start, stop, offset

    def scan_range(path: str, start: int, stop: int, offset: int) -> Iterator[tuple]:
        with io.BufferedReader(storage.open_file(path)) as stream:
            yield framing.scan(stream, offset, offset + part_bytes, (start, stop))

    fields = "_head binary, _first bigint, _end bigint, _position bigint"
    ranges_df = repartition_files(
        flat_map(files_df, plan_ranges, ["path"], fields, files_df.columns)
    )
    fields = "_line bigint, _opens boolean, _stays_open boolean, _resumes bigint"
    input_cols = ["path", "_first", "_end", "_position"]
    scanned_df = flat_map(ranges_df, scan_range, input_cols, fields, ranges_df.columns)

    # Each byte range preserves the incoming quote state, inverts it, or resets it to a fixed value.
    file_window = Window.partitionBy("path").orderBy("_position")
    opens = col("_opens")
    stays_open = col("_stays_open")
    flipped = col("_flipped")
    reset_state = last(
        when(opens == stays_open, opens != flipped), ignorenulls=True
    ).over(file_window)
    starts_in_quotes = lag("_is_open", default=False).over(file_window)
    has_unclosed_quote = last("_is_open").over(
        file_window.rowsBetween(*_UNBOUNDED_FRAME)
    )
    return (
        scanned_df.withColumn(
            "_flipped", count_if(opens & ~stays_open).over(file_window) % 2 == 1
        )
        .withColumn("_is_open", coalesce(reset_state, lit(False)) != flipped)
        .withColumn(
            "_start", when(starts_in_quotes, col("_resumes")).otherwise(col("_line"))
        )
        .withColumn("_end", when(~has_unclosed_quote, col("_end")))
        .where(isnotnull("_start"))
        .withColumn("_stop", coalesce(lead("_start").over(file_window), "_end"))
        .select(*quote_columns(files_df.columns), *_SPLIT_COLUMNS)
    )


def _fetch_splits(splits_df: DataFrame) -> DataFrame:
    def read_split(
        path: str, header: bytes, start: int, stop: int | None
    ) -> Iterator[tuple]:
        with storage.open_file(path) as stream:
            # Prepend an empty line so the split's first bytes are never mistaken for a BOM.
            yield (b"\n" + header + read_byte_range(stream, start, stop or start),)

    return flat_map(
        repartition_files(splits_df),
        read_split,
        ["path", *_SPLIT_COLUMNS],
        "content binary",
        splits_df.columns,
    )
