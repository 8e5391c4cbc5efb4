"""Enrich rows from lookup tables and profile lookup coverage before a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_last

from loadbay.operators.asof import AsOfLookup
from loadbay.operators.chains import resolve_chains
from loadbay.operators.lookup import (
    Lookup,
    estimate_distinct_keys,
    flag_matches,
    match_count_aggregates,
)
from loadbay.operators.ranges import RangeLookup
from loadbay.operators.ranking import first_per_key
from loadbay.plans.desk import (
    CURRENT_VERSIONS_SQL,
    current_version_lookup,
    latest_version_order,
    read_table,
)


def lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each posting with its current account version and a ``matched`` flag."""
    postings = read_table(spark, data_dir, "postings")
    versions = read_table(spark, data_dir, "account_versions")
    lookup = current_version_lookup(
        versions, "version_id", "billing_cycle", "last_name"
    )
    return lookup.enrich(
        postings.select("posting_id", "revision", "account_number", "amount")
    )


LOOKUP_ENRICH_SQL = f"""
    SELECT p.posting_id, p.revision, p.account_number, p.amount,
           v.version_id, v.billing_cycle, v.last_name, v.version_id IS NOT NULL AS matched
    FROM postings p LEFT JOIN ({CURRENT_VERSIONS_SQL}) v ON v.account_number = p.account_number
"""


def lookup_latest_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each account version with the latest posted row for its account.

    Here the lookup table is the large, skewed side of the join.
    """
    columns = ["posting_id", "revision", "posted_at", "amount"]
    lookup = Lookup(
        rows=read_table(spark, data_dir, "postings").where(col("status") == "posted"),
        on=["account_number"],
        columns=columns,
        order_by=[desc_nulls_last("posted_at"), desc("posting_id"), desc("revision")],
    )
    versions = read_table(spark, data_dir, "account_versions")
    source = versions.select("version_id", "account_number")
    return lookup.enrich(source).select(*source.columns, "matched", *columns)


LOOKUP_LATEST_POSTING_SQL = """
    WITH latest AS (
        SELECT * FROM postings WHERE status = 'posted'
        QUALIFY row_number() OVER (PARTITION BY account_number
            ORDER BY posted_at DESC NULLS LAST, posting_id DESC, revision DESC) = 1)
    SELECT v.version_id, v.account_number, p.posting_id IS NOT NULL AS matched,
           p.posting_id, p.revision, p.posted_at, p.amount
    FROM account_versions v LEFT JOIN latest p ON p.account_number = v.account_number
"""


def lookup_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each posting with the account version effective at ``posted_at`` (as-of join)."""
    lookup = AsOfLookup(
        rows=read_table(spark, data_dir, "account_versions"),
        on=["account_number"],
        as_of="posted_at",
        valid_from="valid_from",
        columns=["version_id", col("status").alias("account_status"), "credit_limit"],
        order_by=[desc("version_id")],
    )
    postings = read_table(spark, data_dir, "postings")
    source = postings.select("posting_id", "revision", "posted_at", "account_number")
    return lookup.enrich(source).drop("account_number", "matched")


LOOKUP_ASOF_SQL = """
    SELECT p.posting_id, p.revision, p.posted_at,
           v.version_id, v.status AS account_status, v.credit_limit
    FROM postings p LEFT JOIN LATERAL (
        SELECT * FROM account_versions v
        WHERE v.account_number = p.account_number AND v.valid_from <= p.posted_at
        ORDER BY v.valid_from DESC, v.version_id DESC LIMIT 1) v ON true
"""


def lookup_fee_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each posting with the first fee band matching on institution, kind and amount range."""
    lookup = RangeLookup(
        rows=read_table(spark, data_dir, "fee_bands"),
        on=["institution_id", "kind"],
        value="amount",
        low="min_amount",
        high="max_amount",
        columns=["band_id", "fee_rate"],
        order_by=["priority", "band_id"],
    )
    enriched = lookup.enrich(read_table(spark, data_dir, "postings"))
    return enriched.select("posting_id", "revision", "amount", "band_id", "fee_rate")


LOOKUP_FEE_BAND_SQL = """
    SELECT p.posting_id, p.revision, p.amount, b.band_id, b.fee_rate
    FROM postings p LEFT JOIN LATERAL (
        SELECT * FROM fee_bands b
        WHERE b.institution_id = p.institution_id AND b.kind = p.kind AND p.amount IS NOT NULL
          AND coalesce(p.amount >= b.min_amount, true) AND coalesce(p.amount < b.max_amount, true)
        ORDER BY b.priority, b.band_id LIMIT 1) b ON true
"""


def lookup_successor_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account number to its current number by following the ``replaced_by`` chain."""
    versions = read_table(spark, data_dir, "account_versions").dropna(
        subset="account_number"
    )
    links = first_per_key(versions, ["account_number"], latest_version_order())
    return resolve_chains(links, "account_number", "replaced_by").select(
        "account_number",
        "outcome",
        col("final_key").alias("final_number"),
        col("hops").cast("int"),
    )


LOOKUP_SUCCESSOR_CHAIN_SQL = f"""
    WITH RECURSIVE links AS (
        SELECT * FROM ({CURRENT_VERSIONS_SQL}) WHERE account_number IS NOT NULL),
    ends AS (
        SELECT account_number, if(replaced_by IS NULL, 'current', 'unknown') AS outcome,
               coalesce(replaced_by, account_number) AS final_number,
               (replaced_by IS NOT NULL)::INT AS hops
        FROM links
        WHERE replaced_by IS NULL OR replaced_by NOT IN (SELECT account_number FROM links)
        UNION ALL
        SELECT l.account_number, e.outcome, e.final_number, e.hops + 1
        FROM ends e JOIN links l ON l.replaced_by = e.account_number)
    SELECT account_number, coalesce(outcome, 'loop') AS outcome, final_number, hops
    FROM links LEFT JOIN ends USING (account_number)
"""


def lookup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched postings by institution and arrival date."""
    load_day = col("recorded_at").cast("date").alias("load_day")
    flagged = _read_flagged_postings(spark, data_dir)
    return flagged.groupBy("institution_id", load_day).agg(*match_count_aggregates())


_FLAGGED_POSTINGS_SQL = """
    SELECT *, EXISTS (FROM account_versions v WHERE v.account_number = p.account_number) AS matched
    FROM postings p
"""

LOOKUP_METRICS_SQL = f"""
    SELECT institution_id, recorded_at::DATE AS load_day, count(*) AS rows_total,
           count(*) FILTER (matched) AS rows_total_match,
           count(*) FILTER (NOT matched) AS rows_total_no_match
    FROM ({_FLAGGED_POSTINGS_SQL}) GROUP BY ALL
"""


def approx_unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate total and unmatched distinct account numbers in postings, per institution."""
    return estimate_distinct_keys(
        _read_flagged_postings(spark, data_dir), "account_number", ["institution_id"]
    )


EXACT_UNMATCHED_KEYS_SQL = f"""
    SELECT institution_id, count(*) AS row_count, count(DISTINCT account_number) AS key_count,
           count(DISTINCT account_number) FILTER (NOT matched) AS unmatched_count
    FROM ({_FLAGGED_POSTINGS_SQL}) GROUP BY ALL
"""


def _read_flagged_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    versions = read_table(spark, data_dir, "account_versions")
    return flag_matches(
        read_table(spark, data_dir, "postings"), versions, ["account_number"]
    )
