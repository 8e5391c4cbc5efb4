"""Update a copy of the ledger from postings using full and incremental load strategies."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_sub, desc, lit, weekday

from loadbay.functions.times import MAX_TIMESTAMP, at
from loadbay.jobs.batch_load import BatchLoad
from loadbay.jobs.incremental import append_new_rows, rebuild_touched_partitions, upsert
from loadbay.jobs.load import DeleteWhere, copy_query, load
from loadbay.operators.ranking import first_per_key
from loadbay.operators.reconcile import find_drifted_rows, reconcile
from loadbay.plans.desk import amount_total, read_table
from loadbay.sinks.table import Table
from loadbay.sources.query import Query
from loadbay.workspace import new_folder

LAST_LOADED_AT = datetime(2020, 4, 8, 12)

PARTITION_BY_POSTING_DAY = {"posting_day": "CAST(posted_at AS DATE)"}
# IDs are sequential, so new rows touch few partitions. The modulus caps the partition count.
PARTITION_BY_ID_RANGE = {"id_range": "pmod(posting_id DIV 1000000, 4096)"}


def create_seeded_table(
    df: DataFrame, job_name: str, partition_by: Mapping[str, str] | None = None
) -> Table:
    """Create a working table for a job in a new folder and seed it with ``df``."""
    table = Table.like(df, new_folder(df.sparkSession, job_name), partition_by)
    table.append(df)
    return table


def table_copy(
    spark: SparkSession,
    data_dir: str,
    status: str = "posted",
    start: datetime = datetime(2020, 4, 1),
    end: datetime = datetime(2020, 5, 1),
) -> DataFrame:
    """Truncate the ledger and reload it with postings for the given status and period."""
    query = Query(
        """
        SELECT * FROM {postings}
        WHERE status = :status AND posted_at >= :start AND posted_at < :end
        """,
        parameters={"status": status, "start": start, "end": end},
        tables={"postings": read_table(spark, data_dir, "postings")},
    )
    target = create_seeded_table(
        read_table(spark, data_dir, "ledger_entries"), "table-copy"
    )
    copy_query(spark, query, target)
    return target.read().select(
        "posting_id", "revision", "account_number", "amount", "posted_at", "memo"
    )


TABLE_COPY_SQL = """
    SELECT posting_id, revision, account_number, amount, posted_at, memo FROM postings
    WHERE status = 'posted' AND posted_at >= '2020-04-01' AND posted_at < '2020-05-01'
"""


def ledger_delete_reload(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2020, 4, 1),
    end: datetime = datetime(2020, 4, 15),
) -> DataFrame:
    """Delete and reload a period of the ledger in a single operation."""
    in_period = (col("posted_at") >= at(start)) & (col("posted_at") < at(end))
    ledger, postings = _read_tagged_ledger_and_postings(spark, data_dir)
    target = create_seeded_table(ledger, "delete-reload", PARTITION_BY_POSTING_DAY)
    partition_filter = col("posting_day").between(str(start.date()), str(end.date()))
    load(postings.where(in_period), target, DeleteWhere(partition_filter & in_period))
    return target.read().select(
        "posting_id", "revision", "status", "amount", "posted_at", "origin"
    )


LEDGER_DELETE_RELOAD_SQL = """
    SELECT posting_id, revision, status, amount, posted_at, 'kept' AS origin FROM ledger_entries
    WHERE (posted_at >= '2020-04-01' AND posted_at < '2020-04-15') IS NOT TRUE
    UNION ALL
    SELECT posting_id, revision, status, amount, posted_at, 'loaded' FROM postings
    WHERE posted_at >= '2020-04-01' AND posted_at < '2020-04-15'
"""


def ledger_replace_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily ledger partitions that have new postings since the last load."""
    ledger, postings = _read_tagged_ledger_and_postings(spark, data_dir)
    target = create_seeded_table(ledger, "replace-days", PARTITION_BY_POSTING_DAY)
    rebuild_touched_partitions(postings, target, "recorded_at")
    posting_day = col("posted_at").cast("date").alias("posting_day")
    return target.read().select(
        posting_day, "posting_id", "revision", "amount", "origin"
    )


_LEDGER_MARK_SQL = (
    "(SELECT coalesce(max(recorded_at), '1900-01-01') FROM ledger_entries)"
)

LEDGER_REPLACE_DAYS_SQL = f"""
    WITH both_sides AS (
        SELECT *, 'kept' AS origin FROM ledger_entries UNION ALL SELECT *, 'loaded' FROM postings),
    touched AS (
        SELECT DISTINCT posted_at::DATE AS day, 'loaded' AS wanted FROM postings
        WHERE recorded_at > {_LEDGER_MARK_SQL})
    SELECT posted_at::DATE AS posting_day, posting_id, revision, amount, origin
    FROM both_sides LEFT JOIN touched ON posted_at::DATE IS NOT DISTINCT FROM day
    WHERE origin = coalesce(wanted, 'kept')
"""


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert postings into the ledger, keeping the highest revision of each."""
    ledger = read_table(spark, data_dir, "ledger_entries").withColumn(
        "action", lit("kept")
    )
    target = create_seeded_table(ledger, "upsert", PARTITION_BY_ID_RANGE)
    postings = read_table(spark, data_dir, "postings")
    upsert(postings, target, ["posting_id"], "revision", action_column="action")
    return target.read().select(
        "posting_id", "revision", "status", "amount", "posted_at", "memo", "action"
    )


LEDGER_UPSERT_SQL = """
    WITH newest AS (
        SELECT * FROM postings
        QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY revision DESC) = 1),
    changes AS (
        SELECT n.*, if(l.posting_id IS NULL, 'inserted', 'updated') AS action
        FROM newest n LEFT JOIN ledger_entries l ON l.posting_id = n.posting_id
        WHERE l.posting_id IS NULL OR n.revision > l.revision)
    SELECT posting_id, revision, status, amount, posted_at, memo, action FROM (
        FROM changes
        UNION ALL SELECT *, 'kept' FROM ledger_entries ANTI JOIN changes USING (posting_id))
"""


def ledger_incremental_append(
    spark: SparkSession,
    data_dir: str,
    upper_bounds: Sequence[datetime] = (
        datetime(2020, 5, 1, 12),
        MAX_TIMESTAMP,
        MAX_TIMESTAMP,
    ),
) -> DataFrame:
    """Append postings newer than the ledger's watermark, running one load per upper bound."""
    ledger = read_table(spark, data_dir, "ledger_entries").withColumn("load_no", lit(0))
    path = create_seeded_table(ledger, "incremental-append").path
    postings = read_table(spark, data_dir, "postings")
    for load_no, upper_bound in enumerate(upper_bounds, start=1):
        source = postings.withColumn("load_no", lit(load_no))
        append_new_rows(source, Table.open(spark, path), "recorded_at", upper_bound)
    target_df = Table.open(spark, path).read()
    return target_df.select(
        "posting_id", "revision", "amount", "recorded_at", "load_no"
    )


LEDGER_INCREMENTAL_APPEND_SQL = f"""
    SELECT posting_id, revision, amount, recorded_at, 0 AS load_no FROM ledger_entries
    UNION ALL
    SELECT posting_id, revision, amount, recorded_at, if(recorded_at <= '2020-05-01 12:00', 1, 2)
    FROM postings WHERE recorded_at > {_LEDGER_MARK_SQL} AND recorded_at <= '2999-12-31'
"""


def interrupted_load_retry(
    spark: SparkSession, data_dir: str, stop_in_batch: int = 3
) -> DataFrame:
    """Load postings in weekly batches, interrupt before one is checkpointed, then retry.

    Returns weekly source and target row counts, which are unaffected by the interruption.
    """
    postings = read_table(spark, data_dir, "postings")
    folder = new_folder(spark, "interrupted-load")
    target = Table.like(postings, f"{folder}/postings")

    def create_batch_load() -> BatchLoad:
        return BatchLoad(postings, target, "recorded_at", f"{folder}/receipts")

    first_attempt = create_batch_load()
    batches = first_attempt.pending()[:stop_in_batch]
    if batches:
        first_attempt.run(batches[:-1])
        first_attempt.write(batches[-1])
    create_batch_load().run()

    day = col("recorded_at").cast("date")
    week_start = date_sub(day, weekday(day)).alias("week_start")
    expected = postings.groupBy(week_start).agg(count("*").alias("rows_given"))
    actual = (
        target.read()
        .groupBy(week_start)
        .agg(count("*").alias("rows_saved"), amount_total())
    )
    return expected.join(actual, "week_start", "full")


INTERRUPTED_LOAD_RETRY_SQL = """
    SELECT date_trunc('week', recorded_at)::DATE AS week_start, count(*) AS rows_given,
           count(*) AS rows_saved, sum(amount) AS amount_total
    FROM postings GROUP BY ALL
"""


def reconcile_counts(
    spark: SparkSession,
    data_dir: str,
    loaded_until: datetime = LAST_LOADED_AT,
    strict: bool = False,
) -> DataFrame:
    """Reconcile ledger counts and amounts against the expected postings by day and institution.

    With ``strict``, a count mismatch raises an error instead of being reported as a row.
    """
    source = read_table(spark, data_dir, "postings").where(
        col("recorded_at") <= at(loaded_until)
    )
    expected = first_per_key(source, ["posting_id"], [desc("revision")])
    group_by = [col("posted_at").cast("date").alias("posting_day"), "institution_id"]
    comparison = reconcile(
        expected,
        read_table(spark, data_dir, "ledger_entries"),
        group_by,
        "amount",
        strict,
    )
    return comparison.withColumn("amount_gap", col("amount_gap").cast("decimal(38,4)"))


_DUE_POSTINGS_SQL = """
    SELECT * FROM postings WHERE recorded_at <= '2020-04-08 12:00'
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY revision DESC) = 1
"""

RECONCILE_COUNTS_SQL = f"""
    WITH due AS ({_DUE_POSTINGS_SQL}),
    e AS (SELECT posted_at::DATE AS d, institution_id AS i, count(*) AS n, sum(amount) AS total
          FROM due GROUP BY ALL),
    s AS (SELECT posted_at::DATE AS d, institution_id AS i, count(*) AS n, sum(amount) AS total
          FROM ledger_entries GROUP BY ALL)
    SELECT coalesce(e.d, s.d) AS posting_day, coalesce(e.i, s.i) AS institution_id,
           coalesce(e.n, 0) AS expected_rows, coalesce(s.n, 0) AS saved_rows,
           coalesce(s.total, 0) - coalesce(e.total, 0) AS amount_gap,
           expected_rows = saved_rows AS ok
    FROM e FULL JOIN s ON e.d IS NOT DISTINCT FROM s.d AND e.i IS NOT DISTINCT FROM s.i
"""


def ledger_drift(
    spark: SparkSession, data_dir: str, loaded_until: datetime = LAST_LOADED_AT
) -> DataFrame:
    """List ledger rows needing repair: missing, orphaned, stale, ahead of the source or edited."""
    source = read_table(spark, data_dir, "postings").where(
        col("recorded_at") <= at(loaded_until)
    )
    ledger = read_table(spark, data_dir, "ledger_entries")
    return find_drifted_rows(source, ledger, "posting_id", "revision")


_CHANGED_COLUMNS_SQL = ", ".join(
    f"if(p.{name} IS DISTINCT FROM l.{name}, '{name}', NULL)"
    for name in (
        "account_number institution_id kind status amount fx_rate posted_at recorded_at memo"
    ).split()
)

LEDGER_DRIFT_SQL = f"""
    SELECT posting_id, p.revision AS source_version, l.revision AS saved_version,
           CASE WHEN l.revision IS NULL THEN 'missing' WHEN p.revision IS NULL THEN 'orphaned'
                WHEN l.revision < p.revision THEN 'stale' WHEN l.revision > p.revision THEN 'ahead'
                WHEN concat_ws(',', {_CHANGED_COLUMNS_SQL}) <> '' THEN 'edited' END AS problem,
           if(problem = 'edited', concat_ws(',', {_CHANGED_COLUMNS_SQL}), NULL) AS changed_columns
    FROM ({_DUE_POSTINGS_SQL}) p FULL JOIN ledger_entries l USING (posting_id)
    WHERE problem IS NOT NULL
"""


def _read_tagged_ledger_and_postings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ledger and postings with an ``origin`` audit column marking each row's source."""
    return (
        read_table(spark, data_dir, "ledger_entries").withColumn("origin", lit("kept")),
        read_table(spark, data_dir, "postings").withColumn("origin", lit("loaded")),
    )
