"""Resolve effective workflow settings and the file specs they define.

All of a workflow's documents are in one row, so none of these operations require a shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    inline,
    isnull,
    lit,
    map_zip_with,
    replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    to_variant_object,
    transform,
    try_parse_json,
    udf,
    when,
    xxhash64,
)

from loadbay import storage
from loadbay.formats.settings import (
    DEFAULT_SECTION,
    effective_settings,
    flatten_settings,
    without_repeated_keys,
    yaml_as_json,
)
from loadbay.functions.columns import (
    as_column,
    bind_once,
    columns_except,
    with_struct_fields,
)
from loadbay.tasks import flat_map
from loadbay.workspace import new_folder, qualify_path, stage

# Date format used for a spec when no settings layer defines one.
FALLBACK_DATE_FORMAT = "%Y-%m-%d"

# Nesting depth of a file spec's settings.
_SPEC_DEPTH = 3
_RESOLVED_FIELDS = """
    settings array<struct<keys: array<string>, value_type: string, value_text: string>>,
    error string
"""


def resolve_settings(
    workflows: DataFrame, layers: Sequence[str], environment: str
) -> DataFrame:
    """Deep-merge the JSON documents in the ``layers`` columns; later layers take precedence.

    Within each document, the environment's section is first merged over the DEFAULT section.
    Objects merge key by key; lists, scalars and nulls replace the previous value entirely. Adds
    ``settings``, the flattened result, or ``error`` if a workflow's document cannot be parsed.
    """

    def resolve(*documents: str | None) -> Iterator[tuple]:
        try:
            yield list(
                flatten_settings(effective_settings(documents, environment))
            ), None
        except (ValueError, RecursionError) as error:
            yield None, f"settings are unreadable: {error}"

    return flat_map(
        workflows, resolve, layers, _RESOLVED_FIELDS, keep=workflows.columns
    )


def yaml_to_json(document: str | Column) -> Column:
    """Convert a YAML document to JSON, or null if it cannot be parsed. Executors need PyYAML."""
    return udf(yaml_as_json, "string", useArrow=True)(as_column(document))


def setting_rows(resolved_df: DataFrame) -> DataFrame:
    """Explode settings into ``setting_path`` (a JSON Pointer), ``value_type`` and ``value_text``."""
    passthrough_columns = columns_except(resolved_df, "settings", "error")

    def to_pointer_segment(key: Column) -> Column:
        escaped = replace(replace(key, lit("~"), lit("~0")), lit("/"), lit("~1"))
        return concat(lit("/"), escaped)

    pointer = array_join(transform("keys", to_pointer_segment), "").alias(
        "setting_path"
    )
    exploded_df = resolved_df.select(*passthrough_columns, inline("settings"))
    return exploded_df.select(*passthrough_columns, pointer, "value_type", "value_text")


def merge_spec_settings(
    workflows: DataFrame, layers: Sequence[str], environment: str
) -> DataFrame:
    """Merge like :func:`resolve_settings`, but in the JVM and only down to file spec depth.

    Adds ``settings``, a map of variants, or ``error`` if a document cannot be parsed.
    """

    def apply_environment(document: Column) -> Column:
        section_names = DEFAULT_SECTION, environment
        sections = (
            coalesce(_variant_to_map(document[name]), create_map())
            for name in section_names
        )
        return when(document.isNotNull(), reduce(_deep_merge, sections))

    merged = reduce(
        _deep_merge,
        (bind_once(_parse_json_object(layer), apply_environment) for layer in layers),
    )
    error = when(isnull("settings"), "settings are unreadable")
    return with_struct_fields(workflows, struct(merged.alias("settings"))).withColumn(
        "error", error
    )


def file_specs(
    merged_df: DataFrame, decrypt_keys: Sequence[str] = ("decrypt",)
) -> DataFrame:
    """Return one row per ``file_specs`` object in the output of :func:`merge_spec_settings`.

    A spec that omits its search pattern, date format or a boolean flag inherits the workflow's
    top-level setting; an explicit value, even null, takes precedence. A flag is enabled only by
    JSON true.
    """
    passthrough_columns = columns_except(merged_df, "settings", "error")
    spec_settings = col("_own")
    workflow_settings = col("settings")

    def get_setting(*keys: str) -> Column:
        return coalesce(
            *(
                settings[key]
                for settings in (spec_settings, workflow_settings)
                for key in keys
            )
        )

    def as_string(setting: Column) -> Column:
        return when(schema_of_variant(setting) == "STRING", setting.cast("string"))

    def is_enabled(*keys: str) -> Column:
        return to_json(get_setting(*keys)).eqNullSafe("true")

    entries = explode(_variant_to_map(workflow_settings["file_specs"])).alias(
        "spec", "_own"
    )
    specs = (
        merged_df.select("*", entries)
        .withColumn("_own", _variant_to_map(spec_settings))
        .where(spec_settings.isNotNull())
    )
    fallback = lit(FALLBACK_DATE_FORMAT).cast("variant")
    return specs.select(
        *passthrough_columns,
        "spec",
        as_string(get_setting("search_expr")).alias("search_expr"),
        as_string(spec_settings["unzipped_search_expr"]).alias("unzipped_search_expr"),
        as_string(spec_settings["directory_pattern"]).alias("directory_pattern"),
        as_string(coalesce(get_setting("output_date_format"), fallback)).alias(
            "output_date_format"
        ),
        is_enabled("unzip").alias("unzip"),
        is_enabled(*decrypt_keys).alias("decrypt"),
        is_enabled("import").alias("do_import"),
        as_string(spec_settings["config_path"]).alias("config_path"),
    )


def read_file_specs(
    spark: SparkSession, base_file: str, feed_files: Mapping[str, str], environment: str
) -> DataFrame:
    """Read the specs for a drop folder from a shared YAML file and one YAML file per feed.

    The decryption flag may be named ``decrypt`` or ``gpg_decrypt``.

    Raises:
        ValueError: If a file cannot be parsed.
    """

    def read_text(path: str) -> str:
        return storage.read_bytes(qualify_path(spark, path)).decode()

    documents = [
        (feed, read_text(base_file), read_text(path))
        for feed, path in feed_files.items()
    ]
    workflows = spark.createDataFrame(documents, "feed string, base string, own string")
    json_df = workflows.withColumns(
        {layer: yaml_to_json(layer) for layer in ("base", "own")}
    )
    resolved_df = merge_spec_settings(json_df, ["base", "own"], environment).drop(
        "base", "own"
    )
    resolved_df = stage(resolved_df, new_folder(spark, "specs"))
    if error_row := resolved_df.dropna(subset="error").first():
        raise ValueError(f"feed {error_row['feed']}: {error_row['error']}")
    specs = file_specs(resolved_df, ["decrypt", "gpg_decrypt"])
    return specs.withColumn("spec_id", xxhash64("feed", "spec"))


def _parse_json_object(layer: str) -> Column:
    """Parse a JSON object, falling back to Python only if Spark rejects it (e.g. duplicate keys)."""

    def try_parse(text: Column) -> Column:
        # Wrap the document in an array; otherwise Spark would accept trailing text after it.
        parsed_array = try_parse_json(concat(lit("["), text, lit("]"))).cast(
            "array<variant>"
        )
        return bind_once(
            parsed_array, lambda values: when(size(values) == 1, values[0])
        )

    text = as_column(layer)
    deduplicate_keys = udf(without_repeated_keys, "string", useArrow=True)
    return _variant_to_map(
        coalesce(
            try_parse(text),
            try_parse(deduplicate_keys(when(try_parse(text).isNull(), text))),
        )
    )


def _variant_to_map(value: Column) -> Column:
    """Cast a variant to a map, or return null if it is not an object."""
    return value.try_cast("map<string, variant>")


def _deep_merge(lower: Column, upper: Column, depth: int = _SPEC_DEPTH) -> Column:
    def merge_values(_: Column, base: Column, override: Column) -> Column:
        if depth == 1:
            return coalesce(override, base)
        merged = to_variant_object(
            _deep_merge(_variant_to_map(base), _variant_to_map(override), depth - 1)
        )
        return coalesce(merged, override, base)

    return map_zip_with(lower, upper, merge_values)
