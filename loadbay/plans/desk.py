"""Table schemas, file layouts and the schedule shared by the ingestion plans."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, desc_nulls_last, lit, substring

from loadbay.functions.crypto import EncryptionKey
from loadbay.functions.text import strip
from loadbay.functions.times import parse_server_time
from loadbay.operators.lookup import Lookup
from loadbay.operators.routing import SPEC_SCHEMA
from loadbay.operators.schedule import Schedule
from loadbay.sources.records import LayoutByColumn
from loadbay.sources.text_layouts import Delimited, FixedWidth
from loadbay.sources.workbooks import Worksheet
from loadbay.tasks import ensure_min_partitions

_POSTING_SCHEMA = """
    posting_id bigint, revision int, account_number string, institution_id bigint, kind string,
    status string, amount decimal(19,4), fx_rate double, posted_at timestamp_ntz,
    recorded_at timestamp_ntz, memo string
"""
SCHEMAS = {
    "postings": _POSTING_SCHEMA,
    "ledger_entries": _POSTING_SCHEMA,
    "account_versions": """
        version_id bigint, account_number string, institution_id bigint, valid_from timestamp_ntz,
        billing_cycle int, first_name string, last_name string, address string, status string,
        credit_limit decimal(19,4), replaced_by string
    """,
    "fee_bands": """
        band_id bigint, institution_id bigint, kind string, min_amount decimal(19,4),
        max_amount decimal(19,4), priority int, fee_rate decimal(7,6)
    """,
    "account_files": """
        file_id bigint, layout string, file_name string, file_date date, content binary
    """,
    "inbound_files": """
        file_id bigint, feed string, file_name string, entry_type string, modify_text string,
        arrived_at timestamp_ntz, content binary
    """,
    "file_specs": SPEC_SCHEMA,
    "site_listings": """
        site string, folder string, file_name string, entry_type string, size_bytes bigint,
        modify_text string, listed_at timestamp_ntz
    """,
    "bucket_objects": "uri string, store_type string, size_bytes bigint, modified_at timestamp_ntz",
    "workflow_settings": """
        workflow_id bigint, workflow_name string, base_config string, source_config string
    """,
    "workflow_runs": """
        run_id bigint, workflow_id bigint, execution_date timestamp_ntz, run_state string,
        started_at timestamp_ntz, ended_at timestamp_ntz, control_flag int
    """,
    "notices": """
        notice_id bigint, workflow_id bigint, recipient string, subject string, body string,
        attachments array<string>, params array<struct<param_name: string, param_value: string>>
    """,
}

# Every feed is ingested daily at noon, starting on this date.
DAILY_AT_NOON = Schedule(datetime(2020, 3, 26, 12))

# Encryption key for the sample data. It is not secret, so pass your own key to the plans.
SAMPLE_KEY = EncryptionKey(b"not-a-real-key-only-for-tests-00")

# The institution on whose behalf account files are loaded.
INSTITUTION_ID = 1042
# Last names are truncated to this length when building a customer name.
LAST_NAME_LENGTH = 100

# Maps the standard account file headers to table column names.
ACCOUNT_COLUMNS = {
    "AccountNumber": "account_number",
    "Billingcycle": "billing_cycle",
    "FirstName": "first_name",
    "LastName": "last_name",
    "Address": "address",
    "Balance": "balance",
}
ACCOUNT_HEADER = tuple(ACCOUNT_COLUMNS)

LAYOUTS = {
    "comma": Delimited(),
    "pipe": Delimited(separator="|", encoding="latin-1", skip_rows=2, skip_footer=1),
    "tab": Delimited(separator="\t", quote=None, names=ACCOUNT_HEADER),
    "fixed": FixedWidth(
        widths=(16, 13, 14, 24, 48, 14), names=ACCOUNT_HEADER, ignore_header=True
    ),
    "workbook": Worksheet(),
}
ANY_LAYOUT = LayoutByColumn("layout", LAYOUTS)


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a source table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def account_files(spark: SparkSession, data_dir: str, *layouts: str) -> DataFrame:
    """Read account files in the given layouts (default: all), partitioned for parallel parsing."""
    files = read_table(spark, data_dir, "account_files")
    return ensure_min_partitions(
        files.where(col("layout").isin(*layouts)) if layouts else files
    )


def with_modified_at(entries: DataFrame) -> DataFrame:
    """Add ``modified_at``, parsed from the modification time in the file server's listing."""
    return entries.withColumn("modified_at", parse_server_time("modify_text"))


def latest_version_order() -> list[Column]:
    """Return the sort order that puts an account's latest version first."""
    return [desc_nulls_last("valid_from"), desc("version_id")]


def current_version_lookup(versions: DataFrame, *columns: str) -> Lookup:
    """Build a lookup of ``columns`` from each account's latest version, keyed by account number."""
    return Lookup(
        rows=versions,
        on=["account_number"],
        columns=columns,
        order_by=latest_version_order(),
    )


def customer_name(first_name: str, last_name: str) -> Column:
    """Concatenate the trimmed first name and the trimmed, truncated last name with a space."""
    return concat(
        strip(first_name), lit(" "), substring(strip(last_name), 1, LAST_NAME_LENGTH)
    )


def amount_total() -> Column:
    """Sum ``amount``, widening its decimal precision to avoid overflow."""
    return F.sum(col("amount").cast("decimal(28,4)")).alias("amount_total")


CURRENT_VERSIONS_SQL = """
    SELECT * FROM account_versions
    QUALIFY row_number() OVER (
        PARTITION BY account_number ORDER BY valid_from DESC NULLS LAST, version_id DESC) = 1
"""

MODIFIED_AT_SQL = r"""
    CASE WHEN regexp_full_match(modify_text, '\d{8}([01]\d|2[0-3])[0-5]\d[0-5]\d(\.\d{1,6})?')
              AND modify_text NOT LIKE '0000%'
         THEN try_strptime(modify_text[:14], '%Y%m%d%H%M%S')
              + to_microseconds(rpad(modify_text[16:], 6, '0')::BIGINT) END
"""


def window_end_sql(time: str) -> str:
    """Return a SQL expression for the first noon at or after ``time``."""
    return f"(({time} - INTERVAL '12 hours 1 microsecond')::DATE + INTERVAL 36 HOURS)"


def utf16_hex_sql(expr: str) -> str:
    """Return a SQL expression that hex-encodes the UTF-16LE bytes of a string."""
    code_points = f"[ord(letter) FOR letter IN regexp_extract_all({expr}, '(?s).')]"
    surrogate_pair = "[55232 + code // 1024, 56320 + code % 1024]"
    code_units = f"flatten([if(code < 65536, [code], {surrogate_pair}) FOR code IN {code_points}])"
    hex_units = (
        f"[printf('%02X%02X', unit % 256, unit // 256) FOR unit IN {code_units}]"
    )
    return f"if({expr} = '', '', array_to_string({hex_units}, ''))"
