"""Deduplicate repeated runs of lines using a suffix array over line ids.

Only DataFrame operations are used. Texts are read twice and shuffled once, for the rewrite; all
other steps operate on integers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from loadbay.functions.columns import bind_once, quote_columns, with_struct_fields
from loadbay.llm.suffix_array import build_suffix_array
from loadbay.workspace import new_folder, scratch_folder, stage

MIN_RUN_CHARS = 50

_NULL_ID_SENTINEL = -(2**63)
_TEXT_KEY = ["doc", "text_hash"]
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def remove_repeated_runs(docs: DataFrame, min_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """Remove repeated runs of lines from each row's ``text`` and add ``n_lines_removed``.

    Lines are split on LF and compared exactly. A line is removed if it belongs to a run of
    consecutive lines that has at least ``min_chars`` characters, counting one per line ending, and
    that also starts at an earlier position: in a document with a smaller id, or earlier in the same
    one. The first occurrence of every line is therefore kept, and a short line such as ``}`` is
    removed only as part of a longer run.

    A null text stays null, and a text with all its lines removed becomes empty. Rows with a null id
    sort first. Duplicate rows are treated as one document and get the same result; different texts
    that share an id are ordered by their hash. Empty input gives empty output. Other columns are
    passed through, except that an existing ``n_lines_removed`` is replaced.
    """
    span = struct("first_line", (col("first_line") + col("n_lines")).alias("after"))
    spans_to_remove = (
        repeated_runs(docs, min_chars)
        .groupBy(_doc_key(), "text_hash")
        .agg(sort_array(collect_list(span)).alias("cuts"))
    )
    columns = [name for name in docs.columns if name.lower() != "n_lines_removed"]
    keyed = docs.select(*_text_key(), struct(*quote_columns(columns)).alias("row"))
    text, spans = col("row.text"), col("cuts")

    def remove_spans(lines: Column) -> Column:
        def slice_lines(start: Column, stop: Column) -> Column:
            return F.slice(lines, start + 1, greatest(stop - start, lit(0)))

        def build_result(kept: Column) -> Column:
            n_removed = F.size(lines) - F.size(kept)
            return struct(
                array_join(kept, "\n").alias("new_text"), n_removed.alias("removed")
            )

        starts = array_prepend(spans.after, 0)
        stops = array_append(spans.first_line, F.size(lines))
        return bind_once(flatten(zip_with(starts, stops, slice_lines)), build_result)

    rewritten = when(spans.isNotNull(), bind_once(split(text, "\n"), remove_spans))
    cleaned = with_struct_fields(
        keyed.join(spans_to_remove, _TEXT_KEY, "left"), rewritten
    ).select(
        col("row").withField("text", coalesce("new_text", text)).alias("row"),
        coalesce("removed", lit(0)).alias("n_lines_removed"),
    )
    return cleaned.select("row.*", "n_lines_removed")


def repeated_runs(docs: DataFrame, min_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """Return the later occurrences of maximal repeats that :func:`remove_repeated_runs` removes.

    Each has ``doc_id``, ``text_hash``, ``first_line`` (zero-based) and ``n_lines``, plus the
    position of an earlier occurrence as ``source_doc_id`` and ``source_line``. Runs may overlap,
    but none is contained in another.
    """
    if min_chars < 1:
        raise ValueError("min_chars must be at least 1")
    spark = docs.sparkSession
    with scratch_folder(spark, "line-dedup") as folder:
        segments = stage(_find_repeated_segments(docs, min_chars, folder), folder)
        # Search only the first of identical segments; the rest are duplicates in their entirety.
        distinct = segments.groupBy("symbols", "sizes").agg(
            F.min("place").alias("source")
        )
        distinct = stage(
            distinct.withColumn("sequence", monotonically_increasing_id()), folder
        )
        full_runs = segments.join(
            distinct.select("symbols", "source"), "symbols"
        ).select("place", "source", F.size("symbols").alias("n_lines"))
        runs = _find_minimal_runs(distinct, min_chars)
        suffixes = build_suffix_array(distinct, folder)
        runs = stage(runs.join(suffixes, ["sequence", "offset"]), folder)
        repeats = full_runs.unionByName(_find_run_occurrences(runs, folder)).where(
            "place > source"
        )
        return stage(_drop_nested_runs(repeats), new_folder(spark, "repeated-runs"))


def _doc_key() -> Column:
    return coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL)).alias("doc")


def _text_key() -> list[Column]:
    return [_doc_key(), xxhash64("text").alias("text_hash")]


def _find_repeated_segments(docs: DataFrame, min_chars: int, folder: str) -> DataFrame:
    """Split texts into segments at lines that occur only once, which no repeated run can contain.

    Each segment has its position as ``place``, its line ids as ``symbols``, and their ``sizes``.
    """
    lines = docs.select(*_text_key(), "text").select(
        *_TEXT_KEY, posexplode(split("text", "\n")).alias("line", "content")
    )
    # Two hashes make a collision very unlikely, even across a trillion lines.
    hashes = {"hash": xxhash64("content"), "check": xxhash64(lit(1), "content")}
    size = least(length(left("content", lit(min_chars))) + 1, lit(min_chars))
    lines = stage(lines.withColumns({**hashes, "size": size}).drop("content"), folder)
    repeated = lines.groupBy(*hashes).count().where("count > 1").drop("count")
    repeated = stage(
        repeated.withColumn("symbol", monotonically_increasing_id()), folder
    )

    sorted_lines = sort_array(collect_set(struct("line", "symbol", "size"))).alias(
        "found"
    )
    lines_by_text = (
        lines.join(repeated, list(hashes)).groupBy(*_TEXT_KEY).agg(sorted_lines)
    )

    def mark_segment_start(entry: Column, i: Column) -> Column:
        return when(~get("found", i - 1).line.eqNullSafe(entry.line - 1), i)

    def split_at(starts: Column) -> Column:
        def slice_segment(start: Column, i: Column) -> Column:
            stop = coalesce(get(starts, i + 1), F.size("found"))
            return F.slice("found", start + 1, stop - start)

        return transform(starts, slice_segment)

    segments = bind_once(
        array_compact(transform("found", mark_segment_start)), split_at
    )
    return (
        lines_by_text.select(*_TEXT_KEY, explode(segments).alias("stretch"))
        .select(
            struct(*_TEXT_KEY, col("stretch")[0].line.alias("line")).alias("place"),
            col("stretch.symbol").alias("symbols"),
            col("stretch.size").alias("sizes"),
        )
        .where(
            aggregate("sizes", lit(0), lambda total, size: total + size) >= min_chars
        )
    )


def _find_minimal_runs(segments: DataFrame, min_chars: int) -> DataFrame:
    """For each line, return the shortest runs of at least ``min_chars`` starting or ending there.

    These cover every longer run, and whether a run is minimal depends only on its own lines. Each
    has ``sequence``, ``offset``, ``place`` and its line count as ``depth``.
    """
    window = Window.partitionBy("sequence")
    ends = F.sum("size").over(window.orderBy("offset"))
    lines = segments.select(
        "sequence", "source", posexplode("sizes").alias("offset", "size")
    )
    lines = lines.withColumns(
        {"begin": ends - col("size"), "end": ends, "total": F.sum("size").over(window)}
    ).withColumns(
        {
            "ahead": count("*").over(
                window.orderBy("begin").rangeBetween(0, min_chars - 1)
            ),
            "behind": count("*").over(
                window.orderBy("end").rangeBetween(1 - min_chars, 0)
            ),
        }
    )

    def build_run(available_chars: Column, offset: Column, depth_col: str) -> Column:
        fields = offset.cast("int").alias("offset"), col(depth_col).cast("int").alias(
            "depth"
        )
        return when(available_chars >= min_chars, struct(*fields))

    forward_run = build_run(col("total") - col("begin"), col("offset"), "ahead")
    backward_run = build_run(col("end"), col("offset") - col("behind") + 1, "behind")
    runs = inline(array_distinct(array_compact(array(forward_run, backward_run))))
    position = col("source").withField("line", col("source.line") + col("offset"))
    return (
        lines.select("sequence", "source", runs)
        .withColumn("place", position)
        .drop("source")
    )


def _find_run_occurrences(runs: DataFrame, folder: str) -> DataFrame:
    """Return each run's ``place``, earliest ``source``, and the ``n_lines`` all occurrences share.

    The suffixes that start with a run form an interval of the suffix array. The interval starts
    where the longest common prefix (LCP) with the previous suffix is shorter than the run, and the
    minimum LCP inside it gives the maximal repeat. Blocks are scanned independently, so a hot
    interval is spread across many tasks; the start of an open interval is carried forward from
    earlier blocks.
    """
    is_start = col("lcp") < col("depth")
    start_index = when(is_start, col("index"))
    preceding_blocks = (
        Window.partitionBy("depth").orderBy("block").rowsBetween(*_PRECEDING_ROWS)
    )
    # Safe to broadcast: at most one row per shuffle partition and depth, and depth <= min_chars.
    carried_starts = (
        runs.groupBy("block", "depth")
        .agg(F.max(start_index).alias("last"))
        .select("block", "depth", F.max("last").over(preceding_blocks).alias("carried"))
    )
    start = F.max(start_index).over(
        Window.partitionBy("block", "depth").orderBy("index")
    )
    members = runs.join(broadcast(carried_starts), ["block", "depth"]).repartition(
        "block"
    )
    members = members.select(
        "place", "depth", "lcp", coalesce(start, "carried").alias("start")
    )
    members = stage(members, folder)
    intervals = members.groupBy("depth", "start").agg(
        F.min("place").alias("source"),
        F.min(when(~is_start, col("lcp"))).alias("n_lines"),
    )
    intervals = stage(intervals.where("n_lines IS NOT NULL"), folder)
    return members.join(intervals, ["depth", "start"]).select(
        "place", "source", "n_lines"
    )


def _drop_nested_runs(runs: DataFrame) -> DataFrame:
    run_end = col("line") + col("n_lines")
    window = Window.partitionBy(*_TEXT_KEY).orderBy("line", desc("n_lines"), "source")
    max_previous_end = F.max(run_end).over(window.rowsBetween(*_PRECEDING_ROWS))
    return (
        runs.select("place.*", "n_lines", "source")
        .withColumn("covered", coalesce(max_previous_end, lit(0)))
        .where(run_end > col("covered"))
        .select(
            nullif(col("doc"), lit(_NULL_ID_SENTINEL)).alias("doc_id"),
            "text_hash",
            col("line").alias("first_line"),
            "n_lines",
            nullif(col("source.doc"), lit(_NULL_ID_SENTINEL)).alias("source_doc_id"),
            col("source.line").alias("source_line"),
        )
    )
