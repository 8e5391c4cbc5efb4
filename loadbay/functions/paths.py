"""Column expressions for paths and object URIs. Paths are used as is, not decoded or trimmed."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    instr,
    left,
    length,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    replace,
    rtrim,
    size,
    split,
    struct,
    substr,
    substring_index,
    when,
)

from loadbay.functions.columns import as_column
from loadbay.functions.text import percent_decode

ENCRYPTED_EXTENSION = ".gpg"


def base_name(path: str | Column) -> Column:
    """Return the path component after the last slash."""
    return substring_index(as_column(path), "/", -1)


def dir_name(path: str | Column) -> Column:
    """Return the directory part, stripping trailing slashes unless it consists only of slashes."""
    path = as_column(path)
    head = left(path, length(path) - length(base_name(path)))
    return coalesce(nullif(rtrim(head, lit("/")), lit("")), head)


def extension(path: str | Column) -> Column:
    """Return the last file extension with its dot, or '' if none. Leading dots are ignored."""
    name = ltrim(base_name(path), lit("."))
    suffix = concat(lit("."), substring_index(name, ".", -1))
    return when(~name.contains("."), "").otherwise(suffix)


def stem(path: str | Column) -> Column:
    """Return the base name without its extension. Also used to name decrypted files."""
    name = base_name(path)
    return left(name, length(name) - length(extension(path)))


def encrypted_file_name(path: str | Column) -> Column:
    """Return the output file name to use after encryption."""
    return concat(base_name(path), lit(ENCRYPTED_EXTENSION))


def join_path(*parts: str | Column) -> Column:
    """Concatenate columns with slashes. A null part yields null instead of being skipped."""
    tokens = [
        token for part in parts for token in (lit("/"), as_column(part).cast("string"))
    ]
    return concat(*tokens[1:])


def child_name(path: str | Column, prefix: Column) -> Column:
    """Return the base name if ``path`` is a direct child of ``prefix``, otherwise null."""
    name = base_name(path)
    return when((as_column(path) == join_path(prefix, name)) & (name != ""), name)


def fill_directory_pattern(
    pattern: Column, date_str: Column, file_type: str = "csv"
) -> Column:
    """Substitute ``<date>`` and ``<type>`` in a directory pattern and strip leading slashes."""
    with_date = replace(pattern, lit("<date>"), date_str)
    return ltrim(replace(with_date, lit("<type>"), lit(file_type)), lit("/"))


def regex_to_glob(pattern: Column) -> Column:
    """Replace each ``.*`` in a file name pattern with the glob wildcard ``*``."""
    return replace(pattern, lit(".*"), lit("*"))


def parse_object_uri(uri: str | Column, store_type: str | Column) -> Column:
    """Parse an object URI into ``struct<container, object_key>``, or null if it is malformed.

    Supported formats, by store type, are ``s3://bucket/key`` (s3), ``gs://bucket/key`` (gcs),
    ``/b/bucket/o/percent-encoded-key`` (gcs_blob), ``folder-id/name`` (drive) and ``/path``
    (local).
    """
    uri = as_column(uri)
    store_type = as_column(store_type)
    url = regexp_extract(uri, r"\A[^?#]*", 0)
    segments = split(uri, "/")
    return (
        when(
            store_type.isin("s3", "gcs") & url.contains("://"),
            _split_at_first_slash(substr(url, instr(url, "://") + 3)),
        )
        .when(
            (store_type == "gcs_blob") & (size(segments) == 5),
            _location_struct(
                percent_decode(get(segments, 2)), percent_decode(get(segments, 4))
            ),
        )
        .when((store_type == "drive") & uri.contains("/"), _split_at_first_slash(uri))
        .when(store_type == "local", _location_struct(lit(""), ltrim(uri, lit("/"))))
    )


def _split_at_first_slash(text: Column) -> Column:
    container = substring_index(text, "/", 1)
    return _location_struct(container, substr(text, length(container) + 2))


def _location_struct(container: Column, object_key: Column) -> Column:
    return struct(container.alias("container"), object_key.alias("object_key"))
