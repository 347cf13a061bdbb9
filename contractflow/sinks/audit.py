"""Append-only audit logs for job runs."""

from __future__ import annotations

import hashlib
import json
import logging
import threading
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import count
from types import TracebackType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.functions.text import literal
from contractflow.operators.numbering import number_where
from contractflow.runtime import to_struct_type, create_local_df
from contractflow.sinks.files import FileSystemClient
from contractflow.sources.tables import SCHEMAS

logger = logging.getLogger("contractflow")
logger.addHandler(logging.NullHandler())

UNKNOWN = "N/A"

LOG_SCHEMAS = {
    "steps": f"{SCHEMAS['run_logs']}, run string, line int, contract_id bigint, batch_id bigint",
    "runs": "run_dts timestamp_ntz, rows_fetched bigint, file_written string",
    "exports": "file string, rows bigint, dump_dts timestamp_ntz",
    "processing": (
        "contract_name string, source_system string, target_db string, target_schema string, target_table string, "
        "source_id bigint, row_count bigint, execution_date timestamp_ntz"
    ),
    "calendar_merges": "start_year int, end_year int, row_count bigint, execution_date timestamp_ntz",
}
_LEVELS = {"INFO": logging.INFO, "WARN": logging.WARNING, "ERROR": logging.ERROR}
_IDS_PER_BLOCK = 2**32
_id_reservation_lock = threading.Lock()


def make_run_label(job_name: str, run_time: datetime) -> str:
    """Build the label used as the idempotency key for a run's writes, so reruns don't duplicate rows."""
    return f"{job_name} {run_time.isoformat()}"


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


class AuditLogs:
    """Reads and writes the logs in ``LOG_SCHEMAS``. Each append writes separate files, so jobs can log concurrently.

    The step log includes all columns of ``run_logs``, so run reports and monitors can read it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._files = FileSystemClient(spark, path)

    def append(
        self, name: str, logs_df: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Append a batch of log lines and return the stored rows. Idempotent per ``label``.

        Step log lines are assigned IDs, and ``execution_date`` defaults to the current time. Other missing columns
        are filled with nulls.
        """
        batch_id = (
            hashlib.sha256(label.encode()).hexdigest() if label else uuid.uuid4().hex
        )
        batch_dir = f"{self.path}/{name}/parquet/{batch_id}"
        schema = to_struct_type(LOG_SCHEMAS[name])
        if not self._files.exists(f"{batch_dir}/_SUCCESS"):
            if name == "steps":
                logs_df, _ = number_where(logs_df, "log_id", self.reserve_ids(), "true")
                if "execution_date" not in logs_df.columns:
                    logs_df = logs_df.withColumn(
                        "execution_date", F.expr(literal(_utc_now()))
                    )
            logs_df.to(schema).write.mode("append").parquet(batch_dir)
        return self.spark.read.schema(schema).parquet(batch_dir)

    def append_line(self, name: str, values: Sequence[object]) -> None:
        """Append a single log line as a small JSON file, without running a Spark job."""
        line = json.dumps(
            dict(zip(to_struct_type(LOG_SCHEMAS[name]).names, values, strict=True)),
            default=datetime.isoformat,
        )
        self._files.publish_text(
            f"{self.path}/{name}/json/{_utc_now():%Y%m%d}/{uuid.uuid4().hex}.json", line
        )

    def reserve_ids(self) -> int:
        """Reserve an exclusive block of log IDs and return its first ID. Later blocks have higher IDs."""

        def get_marker_path(block: int) -> str:
            return f"{self.path}/_id_blocks/{block}"

        with _id_reservation_lock:
            blocks = count(self._files.last_of_series(get_marker_path) + 1)
            return _IDS_PER_BLOCK * next(
                block
                for block in blocks
                if self._files.publish_text(get_marker_path(block), "")
            )

    def read(self, name: str) -> DataFrame:
        logs_df = create_local_df(self.spark, [], LOG_SCHEMAS[name])
        for file_format in ("parquet", "json"):
            if self._files.exists(log_dir := f"{self.path}/{name}/{file_format}"):
                reader = self.spark.read.options(
                    recursiveFileLookup=True, pathGlobFilter=f"*.{file_format}"
                )
                logs_df = logs_df.union(
                    reader.load(log_dir, file_format, LOG_SCHEMAS[name])
                )
        return logs_df

    def short_steps(self) -> DataFrame:
        """Return the step log with only the step, row count and contract columns."""
        return self.read("steps").selectExpr(
            "step", "row_count", "contract_name AS contract"
        )


class FeedStepLog:
    """Step logger for a run that processes multiple contracts. Each step writes one line per contract.

    If ``resumable`` is set, a restarted run does not log the same steps again.
    """

    def __init__(
        self, logs: AuditLogs, run_label: str, resumable: bool = False
    ) -> None:
        self.logs = logs
        self.run = run_label
        self.resumable = resumable

    def step(
        self,
        message: str,
        feeds_df: DataFrame,
        row_count: str = "NULL",
        level: str = "'INFO'",
        why: str = "NULL",
    ) -> None:
        """Log a step for each registry row in ``feeds_df``.

        ``row_count``, ``level`` and ``why`` are SQL expressions evaluated against those rows.
        """
        logs_df = feeds_df.selectExpr(
            "contract_id",
            "contract_name",
            "source_system",
            f"{literal(self.run)} AS run",
            f"concat_ws(': ', {literal(message)}, {why}) AS step",
            f"CAST({row_count} AS bigint) AS row_count",
            f"{level} AS level",
        )
        self.logs.append(
            "steps", logs_df, f"{self.run} {message}" if self.resumable else None
        )

    def counted(self, message: str, feeds_df: DataFrame, df: DataFrame) -> None:
        """Log a step with each feed's row count in ``df``, or 0 if it has no rows."""
        counts_df = df.groupBy("contract_id").count()
        self.step(
            message,
            feeds_df.join(counts_df, "contract_id", "left"),
            "coalesce(count, 0)",
        )


class RunLog:
    """Logger for a single run. Each line is written immediately, so a killed run still records its progress.

    Steps are timestamped with the UTC wall-clock time and also sent to the ``contractflow`` Python logger.
    """

    def __init__(
        self,
        logs: AuditLogs,
        contract_name: str,
        source_system: str,
        run_time: datetime,
    ) -> None:
        self.logs = logs
        self.contract_name = contract_name
        self.source_system = source_system
        self.run_time = run_time
        self.label = make_run_label(contract_name, run_time)
        self._first_id = logs.reserve_ids()
        self._lines = count()

    def __enter__(self) -> RunLog:
        self.step("JOB START")
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        if error is None:
            self.step("JOB END")
        else:
            self.step(f"{type(error).__name__}: {error}", level="ERROR")

    def step(
        self, message: str, row_count: int | None = None, level: str = "INFO"
    ) -> None:
        count_suffix = "" if row_count is None else f" ({row_count} rows)"
        logger.log(
            _LEVELS[level], "%s: %s%s", self.contract_name, message, count_suffix
        )
        line_number = next(self._lines)
        feed_fields = (self.contract_name, self.source_system)
        self.logs.append_line(
            "steps",
            (
                self._first_id + line_number,
                _utc_now(),
                level,
                *feed_fields,
                message,
                row_count,
                self.label,
                line_number,
                None,
                None,
            ),
        )

    def set_aside(self, message: str, row_count: int) -> None:
        """Log the number of rejected rows, as a warning if there are any."""
        self.step(message, row_count, "WARN" if row_count else "INFO")

    def exported(self, file_path: str, row_count: int) -> None:
        self.step("CSV WRITTEN", row_count)
        file_name = file_path.rpartition("/")[2]
        self.logs.append_line("runs", (self.run_time, row_count, file_name))
        self.logs.append_line("exports", (file_name, row_count, self.run_time))

    def processed(
        self,
        database: str,
        schema: str,
        table: str,
        row_count: int,
        source_id: int | None = None,
    ) -> None:
        self.logs.append_line(
            "processing",
            (
                self.contract_name,
                self.source_system,
                database,
                schema,
                table,
                source_id,
                row_count,
                self.run_time,
            ),
        )

    def calendar_merged(self, start_year: int, end_year: int, row_count: int) -> None:
        self.step(f"CALENDAR MERGED {start_year}-{end_year}", row_count)
        self.logs.append_line(
            "calendar_merges", (start_year, end_year, row_count, self.run_time)
        )
