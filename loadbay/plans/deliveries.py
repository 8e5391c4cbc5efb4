"""Plans that extract and decrypt inbound files and encrypt outbound files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, date_format, lit, octet_length, sha2

from loadbay.functions.crypto import EncryptionKey, try_decrypt
from loadbay.functions.paths import ENCRYPTED_EXTENSION
from loadbay.functions.text import contains_match
from loadbay.jobs import extraction
from loadbay.jobs.delivery import deliver_archives
from loadbay.operators.unpack import has_suffix
from loadbay.plans.desk import SAMPLE_KEY, account_files, read_table
from loadbay.sources.files import fetch_files
from loadbay.tasks import ensure_min_partitions
from loadbay.workspace import new_folder


def unzip_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the members of every inbound archive, and report empty and corrupt archives."""
    archives = _read_inbound_files(spark, data_dir).where(
        has_suffix(col("file_name"), ".zip")
    )
    members = extraction.extract_archives(
        ensure_min_partitions(archives), new_folder(spark, "unzip")
    )
    return members.select(
        "file_id", "member_no", "member_path", "size_bytes", "sha256", "status"
    )


def decrypt_files(
    spark: SparkSession, data_dir: str, key: EncryptionKey = SAMPLE_KEY
) -> DataFrame:
    """Decrypt every inbound '.gpg' file to an output directory, isolating failures."""
    encrypted_files = _read_inbound_files(spark, data_dir).where(
        col("file_name").endswith(ENCRYPTED_EXTENSION)
    )
    outputs = extraction.decrypt_to_folder(
        ensure_min_partitions(encrypted_files), key, new_folder(spark, "decrypt")
    )
    return outputs.select("file_id", "output_name", "status", "size_bytes", "sha256")


def unpack_nested_files(
    spark: SparkSession, data_dir: str, key: EncryptionKey = SAMPLE_KEY
) -> DataFrame:
    """Recursively unzip and decrypt every inbound file until only plain files remain."""
    files = _read_inbound_files(spark, data_dir).dropna(subset="content")
    items = extraction.extract_nested(files, key, new_folder(spark, "unpack-nested"))
    return items.select("file_id", "trail", "depth", "status", "size_bytes", "sha256")


def encrypt_files(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "[.](csv|txt|xlsx)",
    key: EncryptionKey = SAMPLE_KEY,
) -> DataFrame:
    """Encrypt matching account files and return each output's size and decrypted checksum."""
    files = account_files(spark, data_dir)
    output_dir = new_folder(spark, "encrypt")
    outputs = extraction.encrypt_to_folder(
        files, key, output_dir, contains_match("file_name", pattern)
    )
    return fetch_files(outputs).select(
        "file_id",
        "output_name",
        octet_length("content").cast("bigint").alias("sealed_size"),
        sha2(try_decrypt("content", key.column(spark)), 256).alias("plain_sha256"),
    )


ENCRYPT_FILES_SQL = """
    SELECT file_id, file_name || '.gpg' AS output_name, octet_length(content) + 28 AS sealed_size,
           sha256(content) AS plain_sha256
    FROM account_files WHERE regexp_matches(file_name, '[.](csv|txt|xlsx)')
"""


def outbound_delivery(
    spark: SparkSession, data_dir: str, key: EncryptionKey = SAMPLE_KEY
) -> DataFrame:
    """Export postings as one encrypted archive per institution and month, with a CSV per day."""
    output_dir = new_folder(spark, "outbound")
    day = col("recorded_at").cast("date")
    month = date_format(day, "yyyy-MM")
    return deliver_archives(
        read_table(spark, data_dir, "postings").dropna(subset="institution_id"),
        archive=concat(lit("outbound/"), "institution_id", lit("/postings_"), month),
        member=date_format(day, "'postings_'yyyyMMdd'.csv'"),
        columns=["posting_id", "revision", "account_number", "amount", "memo"],
        order_by=["posting_id", "revision"],
        key=key,
        root=output_dir,
        manifest_folder=f"{output_dir}/manifest",
    )


def _csv_cell_sql(expr: str) -> str:
    quoted = f"""'"' || replace({expr}, '"', '""') || '"'"""
    return (
        rf"""coalesce(if(regexp_matches({expr}, '[,"\r\n]'), {quoted}, {expr}), '')"""
    )


OUTBOUND_DELIVERY_SQL = f"""
    WITH members AS (
        SELECT 'outbound/' || institution_id || strftime(recorded_at, '/postings_%Y-%m.zip.gpg')
                   AS delivery_path,
               strftime(recorded_at, 'postings_%Y%m%d.csv') AS member_name, count(*) AS row_count,
               'posting_id,revision,account_number,amount,memo' || chr(10) || string_agg(
                   concat_ws(',', posting_id, revision, {_csv_cell_sql("account_number")},
                             coalesce(amount::VARCHAR, ''), {_csv_cell_sql("memo")}) || chr(10),
                   '' ORDER BY posting_id, revision) AS text
        FROM postings WHERE institution_id IS NOT NULL GROUP BY ALL)
    SELECT delivery_path, member_name, row_count, strlen(text) AS size_bytes, sha256(text) AS sha256
    FROM members
"""


def _read_inbound_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inbound_files").where(
        col("entry_type") == "file"
    )
