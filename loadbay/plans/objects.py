"""Object store inventory plans that operate on URIs without reading object contents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadbay.functions import paths
from loadbay.operators import listings
from loadbay.plans.desk import read_table

WATCHED_PREFIXES = (
    "s3://landing.example/incoming",
    "s3://landing.example/incoming/date=2020-04",
    "gs://report_drop.example/processed",
)


def list_children(
    spark: SparkSession, data_dir: str, prefixes: Sequence[str] = WATCHED_PREFIXES
) -> DataFrame:
    """List the objects directly under each prefix, like a non-recursive directory listing."""
    return listings.list_children(
        read_table(spark, data_dir, "bucket_objects"), prefixes
    )


LIST_CHILDREN_SQL = f"""
    SELECT prefix, uri[length(prefix) + 2:] AS child_name, size_bytes, modified_at
    FROM bucket_objects JOIN unnest({list(WATCHED_PREFIXES)}) p(prefix)
        ON starts_with(uri, prefix || '/')
    WHERE child_name <> '' AND NOT contains(child_name, '/')
    QUALIFY row_number() OVER (PARTITION BY prefix, uri
        ORDER BY modified_at DESC NULLS LAST, size_bytes DESC NULLS LAST) = 1
"""


def object_move_plan(
    spark: SparkSession,
    data_dir: str,
    source_prefix: str = "s3://landing.example/incoming",
    dest_prefix: str = "s3://landing.example/processed",
) -> DataFrame:
    """Plan moves of incoming objects to a flat destination prefix, flagging overwrites."""
    objects_df = read_table(spark, data_dir, "bucket_objects")
    return listings.plan_moves(objects_df, source_prefix, dest_prefix)


OBJECT_MOVE_PLAN_SQL = """
    WITH moves AS (
        SELECT DISTINCT uri AS source_uri,
               's3://landing.example/processed/' || string_split(uri, '/')[-1] AS dest_uri
        FROM bucket_objects
        WHERE starts_with(uri, 's3://landing.example/incoming/') AND NOT ends_with(uri, '/'))
    SELECT *, count(*) OVER dest AS sharing_count,
           source_uri = max(source_uri) OVER dest AS survives,
           dest_uri IN (SELECT uri FROM bucket_objects) AS replaces_existing
    FROM moves WINDOW dest AS (PARTITION BY dest_uri)
"""


def path_parts(
    spark: SparkSession, data_dir: str, output_folder: str = "/out"
) -> DataFrame:
    """Split each URI into path components and derive its encrypted and decrypted output paths."""
    output_folder_col = lit(output_folder)
    uris_df = read_table(spark, data_dir, "bucket_objects").select("uri").distinct()
    return uris_df.select(
        "uri",
        paths.dir_name("uri").alias("dir_name"),
        paths.base_name("uri").alias("base_name"),
        paths.stem("uri").alias("stem"),
        paths.extension("uri").alias("extension"),
        paths.join_path(output_folder_col, paths.encrypted_file_name("uri")).alias(
            "encrypted_path"
        ),
        paths.join_path(output_folder_col, paths.stem("uri")).alias("decrypted_path"),
    )


PATH_PARTS_SQL = r"""
    WITH parts AS (
        SELECT DISTINCT uri, regexp_extract(uri, '(?s)^.*/') AS head,
               string_split(uri, '/')[-1] AS base_name,
               regexp_extract(base_name, '(?s)[^.].*(\.[^.]*)$', 1) AS extension,
               left(base_name, length(base_name) - length(extension)) AS stem
        FROM bucket_objects)
    SELECT uri, coalesce(nullif(rtrim(head, '/'), ''), head) AS dir_name,
           base_name, stem, extension,
           '/out/' || base_name || '.gpg' AS encrypted_path, '/out/' || stem AS decrypted_path
    FROM parts
"""


def uri_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each URI into a bucket or folder ID and an object key, according to its store type."""
    uris_df = (
        read_table(spark, data_dir, "bucket_objects")
        .select("uri", "store_type")
        .distinct()
    )
    parsed_df = uris_df.withColumn(
        "address", paths.parse_object_uri("uri", "store_type")
    )
    return parsed_df.select("uri", "store_type", "address.*")
