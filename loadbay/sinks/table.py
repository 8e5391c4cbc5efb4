"""A target table stored as plain Parquet folders with a declared schema.

The definition is stored in ``table.json`` and the data in ``data/<partition>/load_batch=<name>/``,
readable by any Parquet reader. Every write is staged and then committed with a folder swap
(:mod:`loadbay.sinks.swap`), so a write can read from its own target, and a failed write leaves the
table unchanged. Only one job may write to a table at a time.

Each commit also records a *summary* of every data folder: its row count and the maximum of each
timestamp column. Row counts and watermarks can therefore be read without scanning data files.
"""

import json
import posixpath
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    expr,
    lit,
    map_from_arrays,
    struct,
    to_json,
    translate,
    url_encode,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from loadbay import storage
from loadbay.errors import LoadbayError, SchemaMismatchError
from loadbay.functions.columns import as_column, find_ambiguous_names, quote_columns
from loadbay.operators.reconcile import require_equal_counts
from loadbay.operators.skew import rebalance_for_write
from loadbay.sinks.swap import (
    Swap,
    committed_state,
    finish_swap,
    move_folder,
    swapping,
    pending_moves,
)
from loadbay.workspace import qualify_path, scratch_folder

_BATCH = "load_batch"
# Above this many output partitions, it is worth shuffling by partition before writing.
FEW_FOLDERS = 8
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
# Default buffer sizes of a single Parquet writer.
_WRITER_BYTES = {
    "parquet.block.size": 128 * 2**20,
    "parquet.page.size": 2**20,
    "parquet.dictionary.page.size": 2**20,
}

OverwriteScope = Literal["batch", "partitions", "table"]


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``path``. Construct with :meth:`create`, :meth:`like` or :meth:`open`.

    Attributes:
        schema: The table schema. Loads enforce non-nullable columns and string lengths.
        partition_by: Maps each partition column to the SQL expression that computes it, such as
            ``{"posting_day": "to_date(posted_at)"}``. A *partition* is identified by its folder,
            such as ``posting_day=2020-04-01``; an unpartitioned table has one partition, ''.
    """

    spark: SparkSession = field(repr=False)
    path: str
    schema: StructType = field(repr=False)
    partition_by: Mapping[str, str] = field(repr=False)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Mapping[str, str] | None = None,
    ) -> "Table":
        """Create a table for writing, or open an existing one with the same definition.

        If a previous job crashed during a folder swap, its commit is completed.
        """
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        table = cls(spark, qualify_path(spark, path), schema, dict(partition_by or {}))
        if conflicts := find_ambiguous_names(
            [*schema.names, *table.partition_by, _BATCH]
        ):
            raise SchemaMismatchError(
                f"column and folder names clash: {', '.join(conflicts)}"
            )
        if storage.exists(f"{table.path}/table.json"):
            if cls.open(spark, path) != table:
                raise SchemaMismatchError(f"{table} exists with another definition")
            finish_swap(spark, table.path)
        elif any(storage.list_folder(f"{table.path}/data")):
            raise LoadbayError(f"{table.path}/data holds files that belong to no table")
        else:
            definition = {
                "schema": schema.jsonValue(),
                "partition_by": table.partition_by,
            }
            storage.write_bytes(
                f"{table.path}/table.json", json.dumps(definition).encode()
            )
        return table

    @classmethod
    def like(
        cls, rows: DataFrame, path: str, partition_by: Mapping[str, str] | None = None
    ) -> "Table":
        """Call :meth:`create` with the schema of ``rows``, making every column nullable."""
        return cls.create(
            rows.sparkSession, path, rows.schema.toNullable(), partition_by
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table from its stored definition."""
        path = qualify_path(spark, path)
        metadata = json.loads(storage.read_bytes(f"{path}/table.json"))
        return cls(
            spark,
            path,
            StructType.fromJson(metadata["schema"]),
            metadata["partition_by"],
        )

    def read(
        self, partitions: Iterable[str] | None = None, labelled: bool = False
    ) -> DataFrame:
        """Read the table's current rows, optionally limited to the given partitions.

        With ``labelled``, the partition columns are included as strings, and filtering on them
        enables partition pruning.
        """
        self._require_settled()
        selected = [""] if partitions is None else partitions
        folders = [
            *filter(
                storage.exists, (f"{self.path}/{_data_folder(p)}" for p in selected)
            )
        ]
        if labelled:
            return self._read_labelled(f"{self.path}/data", *folders).drop(_BATCH)
        return self._read_folders(*folders)

    def count(self) -> int:
        """Return the table's row count."""
        return sum(summary["rows"] for summary in self._summaries())

    def latest(self, time: str) -> datetime | None:
        """Return the maximum value of the timestamp column ``time``."""
        if time not in self._time_columns:
            return self.read().agg(F.max(as_column(time))).first()[0]
        timestamps = (summary["latest"].get(time) for summary in self._summaries())
        return max(map(datetime.fromisoformat, filter(None, timestamps)), default=None)

    def is_new(self) -> bool:
        """Return whether the table has no data folder yet."""
        return not storage.exists(f"{self.path}/data")

    def is_partitioned_by(self, columns: Sequence[str]) -> bool:
        """Return whether the partition expressions depend only on the given columns."""
        existing = [name for name in columns if name in self.schema.names]
        try:
            self._read_folders().select(quote_columns(existing)).selectExpr(
                *self.partition_by.values()
            )
        except AnalysisException:
            return False
        return True

    def partition_of(self, rows: DataFrame) -> Column:
        """Return an expression for each row's partition name."""
        parts = (
            concat(lit(f"{name}="), value) for name, value in self._labels(rows).items()
        )
        return concat_ws("/", *parts)

    def partitions_of(self, rows: DataFrame) -> dict[str, int]:
        """Return the row count per target partition, keyed by partition folder."""
        return dict(sorted(rows.groupBy(self.partition_of(rows)).count().collect()))

    def rows_in(self, rows: DataFrame, partitions: Iterable[str]) -> DataFrame:
        """Filter ``rows`` to the given partitions."""
        return rows.where(self.partition_of(rows).isin(list(partitions)))

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Cluster rows by target partition to reduce the number of output files."""
        if not self.partition_by:
            return rows
        keyed_df = rows.withColumns(self._labels(rows))
        return rebalance_for_write(keyed_df, list(self.partition_by)).select(
            quote_columns(rows.columns)
        )

    def append(
        self, rows: DataFrame, batch: str | int | None = None, verify: bool = False
    ) -> int:
        """Append rows and return the number written.

        A named ``batch`` overwrites everything written by a previous attempt at the same batch,
        so retries and replays are idempotent.

        With ``verify``, this and the other write methods count the rows in the staged files, and
        raise ``RowCountMismatchError`` instead of committing if rows are missing or duplicated.
        """
        return self._write(rows, "batch", verify, batch=batch)["rows"]

    def append_batches(
        self,
        rows: DataFrame,
        batches: Mapping[str, Column],
        on_commit: Callable[[str, int], None],
    ) -> int:
        """Append a small number of named batches in one pass and return the total row count.

        ``rows`` must have the table's schema, and each row must match exactly one batch's
        predicate. Batches are verified and committed one at a time, in the given order, as in a
        verified :meth:`append`. ``on_commit`` is called with each batch's name and row count before
        the next is committed.
        """
        batch_index = coalesce(
            *(when(cond, i) for i, cond in enumerate(batches.values()))
        )
        sizes = array(*(count_if(col(_BATCH) == i) for i in range(len(batches))))
        keyed_df = self.clustered(rows).withColumns(
            {_BATCH: batch_index, **self._labels(rows)}
        )
        observation = Observation()
        observed = keyed_df.observe(
            observation, F.count("*").alias("rows"), sizes.alias("sizes")
        )
        with scratch_folder(self.spark, "batches", f"{self.path}/_staging") as scratch:
            staging = f"{scratch}/new"
            _write_side_by_side(
                observed, staging, [_BATCH, *self.partition_by], len(batches)
            )
            require_equal_counts(
                observation.get["rows"], sum(observation.get["sizes"]), self
            )
            grouped = self._read_labelled(staging, staging).groupBy(
                _BATCH, self._partition_name
            )
            stats = grouped.agg(self._summary()).collect()
            for i, (batch, row_count) in enumerate(
                zip(batches, observation.get["sizes"])
            ):
                summaries = {
                    name: json.loads(text) for idx, name, text in stats if idx == str(i)
                }
                require_equal_counts(
                    row_count, sum(s["rows"] for s in summaries.values()), self
                )
                with swapping(self.spark, self.path) as swap:
                    if summaries:
                        move_folder(self.spark, f"{staging}/{_BATCH}={i}", swap.staged)
                    self._commit(swap, summaries, "batch", batch)
                on_commit(batch, row_count)
        return observation.get["rows"]

    def replace(self, rows: DataFrame, verify: bool = False) -> int:
        """Overwrite the whole table and return the number of rows written."""
        return self._write(rows, "table", verify)["rows"]

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[str] = (),
        tallies: Mapping[str, Column] | None = None,
        verify: bool = False,
    ) -> dict[str, int]:
        """Overwrite every partition present in ``rows`` and truncate any others in ``partitions``.

        Returns the total count under ``rows``, plus a match count per predicate in ``tallies``.
        """
        return self._write(
            rows, "partitions", verify, partitions=partitions, tallies=tallies
        )

    def clear_and_append(
        self, partitions: Collection[str], rows: DataFrame, cluster: bool
    ) -> int:
        """Truncate ``partitions`` and append rows to any partition in one verified commit.

        Set ``cluster`` to shuffle the rows by partition first. Returns the number of rows written.
        """
        return self._write(rows, "batch", True, partitions=partitions, cluster=cluster)[
            "rows"
        ]

    def _write(
        self,
        rows: DataFrame,
        scope: OverwriteScope,
        verify: bool,
        *,
        batch: str | int | None = None,
        partitions: Collection[str] = (),
        tallies: Mapping[str, Column] | None = None,
        cluster: bool | None = None,
    ) -> dict[str, int]:
        if cluster is None:
            cluster = not 0 < len(partitions) <= FEW_FOLDERS
        with swapping(self.spark, self.path) as swap:
            metrics = self._stage(rows, swap.staged, tallies or {}, cluster)
            written = metrics.pop("partitions") or ([] if self.partition_by else [""])
            totals = json.loads(metrics.pop("summary"))
            summaries = dict.fromkeys(written, totals if len(written) == 1 else None)
            if verify:
                stats = self._summarise_staged(swap.staged, totals, len(written))
                require_equal_counts(
                    totals["rows"], sum(s["rows"] for s in stats.values()), self
                )
                summaries |= stats if len(written) > 1 else {}
            self._commit(swap, summaries, scope, batch, partitions)
        return metrics | {"rows": totals["rows"]}

    def _commit(
        self,
        swap: Swap,
        summaries: Mapping[str, dict | None],
        scope: OverwriteScope,
        batch: str | int | None,
        truncated: Collection[str] = (),
    ) -> None:
        """Commit the staged partitions. ``summaries`` maps each to its summary, None if unknown."""
        batch_folder = (
            f"{_BATCH}={swap.name if batch is None else quote(str(batch), safe='')}"
        )
        state = committed_state(self.path) or {}
        to_drop = {
            "batch": truncated,
            "partitions": {*truncated, *summaries},
            "table": [""],
        }[scope]
        superseded = set(map(_data_folder, to_drop))
        retained = {
            folder: summary
            for folder, summary in state.items()
            if scope != "table" and posixpath.dirname(folder) not in superseded
        }
        for folder in [
            folder for folder in retained if posixpath.basename(folder) == batch_folder
        ]:
            superseded.add(folder)
            del retained[folder]
        paths = {name: f"{_data_folder(name)}/{batch_folder}" for name in summaries}
        swap.commit(
            superseded,
            paths,
            retained | {paths[name]: summaries[name] for name in paths},
        )

    def _stage(
        self, rows: DataFrame, path: str, tallies: Mapping[str, Column], cluster: bool
    ) -> dict:
        """Stage rows in a single job and return the observed metrics.

        Metrics are collected in the final stage, where a retried task is counted only once.
        """
        rows = rows.withColumns(self._labels(rows))
        if cluster and self.partition_by:
            rows = rebalance_for_write(rows, list(self.partition_by))
        observation = Observation()
        observed = rows.observe(
            observation,
            self._summary().alias("summary"),
            collect_set(self._partition_name).alias("partitions"),
            *(count_if(cond).alias(name) for name, cond in tallies.items()),
        )
        casts = {
            column.name: as_column(column.name).cast(column.dataType)
            for column in self.schema
            if rows.schema[column.name].dataType != column.dataType
        }
        output = observed.withColumns(casts).select(
            *quote_columns(self.schema.names), *self.partition_by
        )
        output.write.partitionBy(*self.partition_by).parquet(path)
        return observation.get

    def _require_settled(self) -> None:
        if pending_moves(self.path):
            raise LoadbayError(f"{self} is in the middle of a change")

    @property
    def _time_columns(self) -> list[str]:
        return [
            column.name
            for column in self.schema
            if column.dataType == TimestampNTZType()
        ]

    def _summary(self, cond: Column | None = None) -> Column:
        """Return an aggregate that summarises all rows, or those matching ``cond``, as JSON."""
        cond = lit(True) if cond is None else cond
        ts_cols = self._time_columns
        latest = (
            F.max(when(cond, as_column(c).cast("timestamp_ntz"))) for c in ts_cols
        )
        by_column = map_from_arrays(lit(ts_cols), array(*latest)).cast(
            "map<string, string>"
        )
        return to_json(struct(count_if(cond).alias("rows"), by_column.alias("latest")))

    def _summaries(self) -> list[dict]:
        """Return the recorded summaries, scanning any folders that lack one.

        Summaries are only missing after an unverified write to multiple partitions.
        """
        self._require_settled()
        state = committed_state(self.path) or ({} if self.is_new() else {"data": None})
        stats = [summary for summary in state.values() if summary]
        if missing := [
            f"{self.path}/{folder}" for folder in state if not state[folder]
        ]:
            stats.append(
                json.loads(self._read_folders(*missing).agg(self._summary()).first()[0])
            )
        return stats

    def _summarise_staged(
        self, path: str, totals: dict, folders: int
    ) -> dict[str, dict]:
        """Summarise the staged files by partition. A single partition only needs footer counts."""
        if folders <= 1:
            return {"": totals | {"rows": self._read_folders(path).count()}}
        stats = (
            self._read_labelled(path, path)
            .groupBy(self._partition_name)
            .agg(self._summary())
        )
        return {name: json.loads(summary) for name, summary in stats.collect()}

    def _read_labelled(self, base_path: str, *folders: str) -> DataFrame:
        partition_cols = [
            StructField(name, StringType()) for name in (*self.partition_by, _BATCH)
        ]
        reader = self.spark.read.schema(StructType(self.schema.fields + partition_cols))
        return reader.options(**{"basePath": base_path} if folders else {}).parquet(
            *folders
        )

    def _read_folders(self, *folders: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*folders)

    def _labels(self, rows: DataFrame) -> dict[str, Column]:
        """Map each partition column to its encoded value, which follows ``=`` in the path."""
        return {
            name: _encode_partition_value(
                expr(sql), rows.selectExpr(sql).schema[0].dataType
            )
            for name, sql in self.partition_by.items()
        }

    @property
    def _partition_name(self) -> Column:
        return concat_ws(
            "/", *(concat(lit(f"{name}="), name) for name in self.partition_by)
        )


def can_write_split(first: Table, second: Table) -> bool:
    """Return whether :func:`write_split` can populate both tables from a single write."""
    stores = (storage.store_address(table.path) for table in (first, second))
    return (
        not (first.partition_by or second.partition_by)
        and all(column in first.schema.fields for column in second.schema)
        and len(set(stores)) == 1
    )


def write_split(
    rows: DataFrame,
    flag_col: str,
    tables: tuple[Table, Table],
    scope: OverwriteScope,
    batch: str | int | None = None,
) -> list[int]:
    """Route rows in one write: to the first table if ``flag_col`` is true, else to the second.

    Apart from the flag, ``rows`` must have the first table's schema. Neither table is committed
    unless the staged row counts of both match their input. Returns the two row counts.
    """
    first, second = tables
    spark = first.spark
    observation = Observation()
    is_first = as_column(flag_col)
    metrics = first._summary(is_first).alias("true"), second._summary(~is_first).alias(
        "false"
    )
    with swapping(spark, first.path) as first_swap, swapping(
        spark, second.path
    ) as second_swap:
        staging = f"{posixpath.dirname(first_swap.staged)}/both"
        rows.observe(observation, *metrics).write.partitionBy(flag_col).parquet(staging)
        targets = {"true": (first, first_swap), "false": (second, second_swap)}
        summaries = {flag: json.loads(text) for flag, text in observation.get.items()}
        for flag, (table, swap) in targets.items():
            storage.make_folder(f"{staging}/{flag_col}={flag}")
            move_folder(spark, f"{staging}/{flag_col}={flag}", swap.staged)
            stats = table._summarise_staged(swap.staged, summaries[flag], folders=1)
            require_equal_counts(summaries[flag]["rows"], stats[""]["rows"], table)
        for flag, (table, swap) in targets.items():
            table._commit(swap, {"": summaries[flag]}, scope, batch)
    return [summaries[flag]["rows"] for flag in targets]


def quarantine(
    rejected_df: DataFrame, path: str, batch: str | int | None = None
) -> int:
    """Append rejected files or rows, with their ``reason``, to a table and return the count."""
    return Table.like(rejected_df, path).append(rejected_df, batch)


def _write_side_by_side(
    rows: DataFrame, path: str, levels: Sequence[str], files: int
) -> None:
    """Write partitioned output with ``files`` concurrent writers per task to avoid a sort.

    The default buffer sizes of a single writer are divided among the concurrent writers.
    """
    buffer_sizes = {option: size // files for option, size in _WRITER_BYTES.items()}
    conf = rows.sparkSession.conf
    previous_limit = conf.get(_OPEN_FILES)
    # Spark falls back to sorting as soon as the limit is reached.
    conf.set(_OPEN_FILES, files + 1)
    try:
        rows.write.options(**buffer_sizes).partitionBy(*levels).parquet(path)
    finally:
        conf.set(_OPEN_FILES, previous_limit)


def _data_folder(partition: str) -> str:
    return posixpath.join("data", partition).rstrip("/")


def _encode_partition_value(value: Column, data_type: DataType) -> Column:
    """Encode a partition value so that Spark neither escapes it nor conflates null and ''."""
    text = value.cast("string")
    if not isinstance(data_type, (DateType, IntegralType)):
        text = when(text == "", "(empty)").otherwise(
            translate(url_encode(text), "%*", "~!")
        )
    return coalesce(text, lit("(null)"))
