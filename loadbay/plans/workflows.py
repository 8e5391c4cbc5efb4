"""Plans for workflow settings, run history and notifications."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, desc, lit

from loadbay.functions.times import format_est_timestamp, format_timestamp
from loadbay.operators.lookup import Lookup
from loadbay.operators.notices import render_fields, render_messages
from loadbay.operators.schedule import high_watermarks, pending_windows, readiness
from loadbay.operators.settings import (
    file_specs,
    merge_spec_settings,
    resolve_settings,
    setting_rows,
)
from loadbay.plans.desk import DAILY_AT_NOON, read_table
from loadbay.sinks.table import quarantine
from loadbay.tasks import ensure_min_partitions
from loadbay.workspace import new_folder, stage

SETTING_LAYERS = ("base_config", "source_config")


def last_run_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workflow's latest run time as the high watermark for its next load."""
    runs_df = read_table(spark, data_dir, "workflow_runs")
    watermarks_df = high_watermarks(
        _read_workflow_ids(spark, data_dir), runs_df, "workflow_id", "execution_date"
    )
    return watermarks_df.select(
        "workflow_id",
        col("watermark").alias("last_run"),
        concat(format_timestamp("watermark"), lit("UTC")).alias("watermark_text"),
    )


LAST_RUN_WATERMARK_SQL = """
    SELECT workflow_id, coalesce(max(execution_date), '1900-01-01') AS last_run,
           strftime(last_run, '%Y-%m-%d %H:%M:%SUTC') AS watermark_text
    FROM workflow_settings LEFT JOIN workflow_runs USING (workflow_id) GROUP BY workflow_id
"""


def readiness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each workflow as ready to start if the control flag of its latest run is 1."""
    latest_run_lookup = Lookup(
        rows=read_table(spark, data_dir, "workflow_runs"),
        on=["workflow_id"],
        columns=["control_flag", "run_id"],
        order_by=[desc("execution_date"), desc("run_id")],
    )
    readiness_df = readiness(_read_workflow_ids(spark, data_dir), latest_run_lookup)
    return readiness_df.select("workflow_id", "run_id", "control_flag", "ready")


READINESS_GATE_SQL = """
    SELECT workflow_id, run_id, control_flag, coalesce(control_flag = 1, false) AS ready
    FROM workflow_settings LEFT JOIN workflow_runs USING (workflow_id)
    QUALIFY row_number() OVER (
        PARTITION BY workflow_id ORDER BY execution_date DESC, run_id DESC) = 1
"""


def pending_run_windows(
    spark: SparkSession, data_dir: str, last_start: datetime = datetime(2020, 5, 31, 12)
) -> DataFrame:
    """List each workflow's pending daily windows and flag those eligible to start."""
    return pending_windows(
        read_table(spark, data_dir, "workflow_runs"), DAILY_AT_NOON, last_start
    )


PENDING_RUN_WINDOWS_SQL = """
    WITH windows AS (
        SELECT workflow_id, unnest(generate_series(
            min(execution_date), TIMESTAMP '2020-05-31 12:00', INTERVAL 1 DAY)) AS execution_date
        FROM workflow_runs WHERE execution_date::TIME = '12:00' GROUP BY workflow_id),
    pending AS (
        SELECT workflow_id, execution_date AS window_start, count(run_id) AS attempts
        FROM windows LEFT JOIN workflow_runs USING (workflow_id, execution_date)
        GROUP BY ALL HAVING count(*) FILTER (run_state = 'success') = 0)
    SELECT workflow_id, window_start, window_start + INTERVAL 1 DAY AS window_end, attempts,
           window_start = min(window_start) OVER (PARTITION BY workflow_id) AS may_start
    FROM pending
"""


def to_est(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each run's times in Eastern Standard Time, for reports and file timestamps."""
    return read_table(spark, data_dir, "workflow_runs").select(
        "run_id",
        format_est_timestamp("execution_date").alias("execution_est"),
        format_est_timestamp("started_at").alias("started_est"),
        format_est_timestamp("ended_at").alias("ended_est"),
    )


TO_EST_SQL = """
    SELECT run_id,
           strftime(execution_date - INTERVAL 5 HOURS, '%Y-%m-%d %H:%M:%S') AS execution_est,
           strftime(started_at - INTERVAL 5 HOURS, '%Y-%m-%d %H:%M:%S') AS started_est,
           strftime(ended_at - INTERVAL 5 HOURS, '%Y-%m-%d %H:%M:%S') AS ended_est
    FROM workflow_runs
"""


def layered_merge(
    spark: SparkSession, data_dir: str, environment: str = "PROD"
) -> DataFrame:
    """List the effective settings of every workflow in an environment."""
    workflows_df = ensure_min_partitions(
        read_table(spark, data_dir, "workflow_settings")
    )
    return setting_rows(
        _quarantine_invalid_settings(
            resolve_settings(workflows_df, SETTING_LAYERS, environment)
        )
    )


def resolve_file_specs(
    spark: SparkSession, data_dir: str, environment: str = "PROD"
) -> DataFrame:
    """List the file specs of every workflow in an environment, including inherited flags."""
    workflows_df = ensure_min_partitions(
        read_table(spark, data_dir, "workflow_settings")
    )
    merged_df = merge_spec_settings(workflows_df, SETTING_LAYERS, environment)
    return file_specs(_quarantine_invalid_settings(merged_df)).select(
        "workflow_id",
        "spec",
        "search_expr",
        "output_date_format",
        "unzip",
        "decrypt",
        "do_import",
        "directory_pattern",
    )


def render_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each notification's subject and body templates, including nested placeholders."""
    rendered_df = render_messages(
        ensure_min_partitions(read_table(spark, data_dir, "notices"))
    )
    return rendered_df.select("notice_id", "recipient", "subject", "body")


def render_template_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each notification's templated attachment names and parameter values."""
    rendered_df = render_fields(
        ensure_min_partitions(read_table(spark, data_dir, "notices"))
    )
    return rendered_df.select("notice_id", "field", "slot", "rendered")


def _read_workflow_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workflow_settings").select("workflow_id")


def _quarantine_invalid_settings(resolved_df: DataFrame) -> DataFrame:
    """Stage the settings so they resolve once, and quarantine workflows with malformed configs."""
    folder = new_folder(resolved_df.sparkSession, "settings")
    resolved_df = stage(resolved_df, folder)
    invalid_df = resolved_df.dropna(subset="error").withColumnRenamed("error", "reason")
    quarantine(invalid_df.drop("settings"), f"{folder}/quarantine")
    return resolved_df.select("workflow_id", "settings")
