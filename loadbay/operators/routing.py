"""Route drop folder entries to their matching file specs.

*Entries* have ``feed``, ``file_name`` and ``entry_type``. *Specs* have the columns of
``SPEC_SCHEMA``. A spec matches the files in its feed whose name contains a match for its
``search_expr``; a spec without one is a catch-all for files that match no pattern in the feed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    inline_outer,
    isnull,
    lit,
    size,
    struct,
    when,
)

from loadbay.functions.columns import bind_once
from loadbay.functions.paths import fill_directory_pattern, join_path, regex_to_glob
from loadbay.functions.text import contains_match
from loadbay.functions.times import at, strftime
from loadbay.operators.schedule import Schedule
from loadbay.operators.skew import skew_join

SPEC_SCHEMA = """
    spec_id bigint, feed string, spec string, search_expr string, unzipped_search_expr string,
    directory_pattern string, output_date_format string, unzip boolean, decrypt boolean,
    do_import boolean, config_path string
"""
DEFAULT_DATE_FORMAT = "%Y-%m"


def route(entries: DataFrame, specs: DataFrame) -> DataFrame:
    """Return one row per file and matching spec, with that spec's effective settings.

    ``route`` is the match type: 'pattern' or 'misc' (catch-all). An unmatched file keeps one row
    with route 'unrouted' and null settings. Each feed's specs are joined as a single array, so a
    file's content is duplicated only for the specs that match it.
    """
    route_type = (
        when(isnull("spec_id"), "unrouted")
        .when(isnull("search_expr"), "misc")
        .otherwise("pattern")
    )
    routed_df = _with_feed_specs(entries, specs).select(
        *entries.columns, inline_outer(_matching_specs())
    )
    return routed_df.withColumn("route", route_type)


def route_matched_files(entries: DataFrame, specs: DataFrame) -> DataFrame:
    """Like :func:`route`, but omit unmatched files and the ``route`` column."""
    return _with_feed_specs(entries, specs).select(
        *entries.columns, inline(_matching_specs())
    )


def filter_matched_entries(entries: DataFrame, specs: DataFrame) -> DataFrame:
    """Keep the entries that match at least one spec, without duplicating them."""
    return (
        _with_feed_specs(entries, specs)
        .where(size(_matching_specs()) > 0)
        .drop("_specs")
    )


def with_landing_folder(routed_df: DataFrame, run_date: Column) -> DataFrame:
    """Add ``file_date``, the run date in the spec's format, and the ``folder`` derived from it."""
    dated_df = routed_df.withColumn("file_date", strftime(run_date, col("date_format")))
    folder = fill_directory_pattern(col("directory_pattern"), col("file_date"))
    return dated_df.withColumn("folder", folder)


def build_import_requests(
    entries: DataFrame, specs: DataFrame, schedule: Schedule, landing_root: str
) -> DataFrame:
    """Build one import request per import-enabled spec and schedule window that has files.

    Entries are assigned to windows by ``modified_at``. ``file_path`` is a glob of the landed files.
    """
    setting_columns = ["config_path", "date_format", "directory_pattern", "import_glob"]
    window_counts = (
        route_matched_files(
            entries.where(col("modified_at") > at(schedule.start)), specs
        )
        .where("do_import")
        .groupBy(
            "spec_id",
            schedule.window_end("modified_at").alias("window_end"),
            *setting_columns
        )
        .agg(count("*").alias("file_count"))
    )
    file_path = join_path(lit(landing_root), "folder", "import_glob").alias("file_path")
    return with_landing_folder(window_counts, col("window_end")).select(
        "spec_id", "window_end", "file_count", "config_path", "file_date", file_path
    )


def _with_feed_specs(entries: DataFrame, specs: DataFrame) -> DataFrame:
    import_pattern = coalesce("unzipped_search_expr", "search_expr", lit("*"))
    settings = struct(
        "spec_id",
        "spec",
        "search_expr",
        "directory_pattern",
        "config_path",
        coalesce("output_date_format", lit(DEFAULT_DATE_FORMAT)).alias("date_format"),
        coalesce("unzip", lit(False)).alias("unzip"),
        coalesce("decrypt", lit(False)).alias("decrypt"),
        coalesce("do_import", lit(True)).alias("do_import"),
        regex_to_glob(import_pattern).alias("import_glob"),
    )
    specs_by_feed = specs.groupBy("feed").agg(collect_list(settings).alias("_specs"))
    return skew_join(
        entries.where(col("entry_type") == "file"), specs_by_feed, ["feed"]
    )


def _matching_specs() -> Column:
    pattern_matches = F.filter(
        "_specs", lambda spec: contains_match("file_name", spec["search_expr"])
    )
    catch_all = F.filter("_specs", lambda spec: spec["search_expr"].isNull())
    return bind_once(
        pattern_matches,
        lambda matches: when(size(matches) > 0, matches).otherwise(catch_all),
    )
