"""Tables with atomic writes on top of plain Parquet directories.

Spark cannot overwrite a directory that it is reading, and a failed overwrite loses the existing data. So each write
goes to a new directory, and only after it succeeds does a small versioned commit file record the directories that make
up the table. Nothing is ever deleted. A table supports one writer at a time; readers need no coordination.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contractflow.contract import ContractError
from contractflow.functions.dates import month_number
from contractflow.functions.text import quote_identifiers, quoted
from contractflow.runtime import to_struct_type, create_local_df
from contractflow.sinks.files import FileSystemClient

_PARTITION_COLUMN = "table_part"

# Optional salt column on input rows, used to distribute one table partition across multiple write tasks.
SALT_COLUMN = "_spread"

# Bounds on the target rows per salt bucket when ``Table.arrange`` splits a large partition.
MIN_SLICE_ROWS, MAX_SLICE_ROWS = 20_000, 400_000

# Streaming writes of fewer than SMALL_WRITE_ROWS rows are compacted once MAX_SMALL_WRITES of them accumulate.
SMALL_WRITE_ROWS = 1_000_000
MAX_SMALL_WRITES = 32


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the table first."""


def validate_table_schema(name: str, actual: StructType, expected: StructType) -> None:
    """Raise if an expected column is missing or differs in type or nullability. Extra columns are allowed."""
    for column in expected:
        if column.name not in actual.names:
            raise ContractError(f"{name} lacks the column {column.name!r}")
        actual_col = actual[column.name]
        if actual_col.simpleString() != column.simpleString():
            raise ContractError(
                f"{name} has {actual_col.simpleString()}, the contract wants {column.simpleString()}"
            )
        if actual_col.nullable != column.nullable:
            raise ContractError(
                f"{name} and the contract disagree on whether {column.name!r} can be null"
            )


@dataclass(frozen=True)
class Partitioning:
    """Partitioning by a low-cardinality integer ``expression``. Partitions can be read and overwritten independently.

    With ``rebalance``, rows are shuffled by partition before writing, which reduces the file count while still
    splitting skewed partitions across tasks. Files are sorted by the ``sorted_by`` column to enable data skipping.
    """

    expression: str
    rebalance: bool = False
    month_of: str | None = None
    buckets: int = 1
    sorted_by: str | None = None

    @classmethod
    def by_month(
        cls, column: str, bucket_by: Sequence[str] = (), buckets: int = 1
    ) -> Partitioning:
        """Partition by month, then split each month into ``buckets`` hash buckets on the ``bucket_by`` columns."""
        month = month_number(quoted(column))
        if not bucket_by or buckets == 1:
            return cls(month, True, quoted(column))
        return cls(
            f"({month}) * {buckets} + pmod(hash({quote_identifiers(bucket_by)}), {buckets})",
            True,
            quoted(column),
            buckets,
        )

    @classmethod
    def by_days(cls, column: str, days: int) -> Partitioning:
        return cls(
            f"int(floor(unix_date(CAST({quoted(column)} AS date)) / {days}))",
            rebalance=True,
        )

    def among(self, partitions: Collection[int]) -> str:
        """Build a SQL predicate matching ``partitions``. Monthly partitioning adds a date range for data skipping."""
        condition = (
            f"({self.expression}) IN ({', '.join(map(str, sorted(partitions)))})"
        )
        if self.month_of:
            months = min(partitions) // self.buckets, max(partitions) // self.buckets
            first_month, last_month = (
                f"make_date({month // 100}, {month % 100}, 1)" for month in months
            )
            condition += f" AND {self.month_of} >= {first_month} AND {self.month_of} < add_months({last_month}, 1)"
        return f"({condition})"


@dataclass(frozen=True)
class _DataFolder:
    name: str
    partition: int | None
    label: str | None
    small: bool = False


@dataclass(frozen=True)
class _Commit:
    schema: dict[str, Any]
    partitioning: Partitioning | None
    folders: list[_DataFolder] = field(default_factory=list)
    adopted: str | None = None
    rewritten: list[int] = field(default_factory=list)
    properties: dict[str, Any] = field(default_factory=dict)


class Table:
    """A snapshot of a table taken when it was opened, plus the writes made through this instance.

    An existing table is validated against ``schema`` and its definition is never altered: it keeps its partitioning
    and any extra columns, which default to null in new rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partitioning: Partitioning | None = None,
    ) -> None:
        self.spark, self.path = spark, path
        self._files = FileSystemClient(spark, path)
        self._wanted = to_struct_type(schema)
        self.version = self._files.last_of_series(self._commit_file)
        self._commit = (
            self._load(self.version)
            if self.version
            else _Commit(self._wanted.jsonValue(), partitioning)
        )
        validate_table_schema(path, self.schema, self._wanted)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open an existing table without requiring a particular schema."""
        table = cls(spark, path, StructType())
        if not table.exists:
            raise FileNotFoundError(f"there is no table at {path}")
        return table

    @classmethod
    def replacing(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
    ) -> Table:
        """Return a table with a new definition. Its first write replaces any existing table at ``path``."""
        table = cls(spark, path, StructType())
        table._commit, table._wanted = _Commit(schema.jsonValue(), partitioning), schema
        return table

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._commit.schema)

    @property
    def partitioning(self) -> Partitioning | None:
        return self._commit.partitioning

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def properties(self) -> dict[str, Any]:
        """Metadata committed atomically with the data, such as the last completed run."""
        return dict(self._commit.properties)

    @property
    def further_columns(self) -> list[str]:
        """Names of stored columns that are not in the schema this table was opened with."""
        return [name for name in self.schema.names if name not in self._wanted.names]

    def create(self, adopt: str | None = None, adding: Collection[str] = ()) -> Table:
        """Create the table if it does not exist.

        ``adopt`` is the path of existing Parquet data to use as the initial content. It is read in place and never
        copied or modified. While in use, it must match the expected column types and may lack only the columns in
        ``adding``. Its extra columns are preserved.
        """
        extra_fields = []
        if adopt and (self._commit.adopted or not self.exists):
            adopt = self._commit.adopted or FileSystemClient(
                self.spark, adopt
            ).absolute(adopt)
            actual = self.spark.read.parquet(adopt, mergeSchema=True).schema
            required = [
                column
                for column in self._wanted
                if column.name in actual.names or column.name not in adding
            ]
            validate_table_schema(adopt, actual, StructType(required).toNullable())
            extra_fields = [
                column for column in actual if column.name not in self._wanted.names
            ]
        if not self.exists:
            self._publish(
                replace(
                    self._commit,
                    schema=StructType([*self.schema, *extra_fields]).jsonValue(),
                    adopted=adopt,
                )
            )
        return self

    def has(self, label: str) -> bool:
        """Return whether the current version contains a write with this label."""
        return any(folder.label == label for folder in self._commit.folders)

    def folders(
        self, partitions: Collection[int] | None = None, label: str | None = None
    ) -> list[str]:
        """List the data directories of the current version, for tools that read the files directly."""
        return [
            f"{self.path}/{folder.name}"
            for folder in self._commit.folders
            if (partitions is None or folder.partition in partitions)
            and label in (None, folder.label)
        ]

    def superseded_folders(self) -> list[str]:
        """List directories referenced only by earlier versions. A retention policy may delete them."""
        previous_names = {
            folder.name
            for version in range(1, self.version)
            for folder in self._load(version).folders
        }
        return sorted(
            {f"{self.path}/{name}" for name in previous_names} - set(self.folders())
        )

    def read(
        self, partitions: Collection[int] | None = None, label: str | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by partition or write label."""
        paths = self.folders(partitions, label)
        df = self._scan(paths) if paths else None
        if self._commit.adopted and label is None:
            adopted_df = self._adopted_rows(partitions)
            if adopted_df is not None:
                df = adopted_df if df is None else df.unionByName(adopted_df)
        return (
            create_local_df(self.spark, [], self.schema.toNullable())
            if df is None
            else df
        )

    def partitions_of(self, rows: DataFrame) -> list[int] | None:
        """Return the distinct partition values of ``rows``, or None if the table is unpartitioned."""
        if not self.partitioning:
            return None
        return sorted(
            rows.selectExpr(f"collect_set({self.partitioning.expression})").first()[0]
        )

    def arrange(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        """Repartition ``rows`` for writing and return the result along with the shuffle columns.

        Large partitions are salted by a hash of ``keys``, so rows with equal keys and ``SALT_COLUMN`` are co-located. A
        window over the shuffle columns and the keys needs no extra shuffle, nor does a write that keeps those columns.
        """
        rows = rows.selectExpr(
            "*",
            f"{self.partitioning.expression if self.partitioning else 0} AS {_PARTITION_COLUMN}",
        )
        row_counts = dict(rows.groupBy(_PARTITION_COLUMN).count().dropna().collect())
        total_rows = sum(row_counts.values())
        parallelism = self.spark.sparkContext.defaultParallelism
        bucket_size = min(
            max(total_rows // (4 * parallelism), MIN_SLICE_ROWS), MAX_SLICE_ROWS
        )
        when_clauses = [
            f"WHEN {part} THEN {math.ceil(size / bucket_size)}"
            for part, size in row_counts.items()
            if size > bucket_size
        ]
        if when_clauses:
            num_buckets_expr = (
                f"CASE {_PARTITION_COLUMN} {' '.join(when_clauses)} ELSE 1 END"
            )
            rows = rows.withColumn(
                SALT_COLUMN,
                F.expr(
                    f"{SALT_COLUMN} + pmod(xxhash64({quote_identifiers(keys)}), {num_buckets_expr})"
                ),
            )
        shuffle_columns = [_PARTITION_COLUMN, SALT_COLUMN]
        num_tasks = math.ceil(total_rows / MAX_SLICE_ROWS)
        if num_tasks > int(self.spark.conf.get("spark.sql.shuffle.partitions")):
            return rows.repartition(num_tasks, *shuffle_columns), shuffle_columns
        return rows.repartition(*shuffle_columns), shuffle_columns

    def append(
        self, rows: DataFrame, label: str | None = None, **properties: Any
    ) -> int:
        """Append ``rows`` and return the row count.

        Rows previously written with the same ``label`` are replaced, so labelled writes are idempotent. An empty
        append adds no directory to the commit, unless the table would otherwise have none.
        """
        written, count = self._write(rows, label)
        retained = self._others(label)
        self._publish(
            replace(
                self._commit,
                folders=retained + written if count or not retained else retained,
            ),
            properties,
        )
        return count

    def append_increment(self, rows: DataFrame, label: str | None = None) -> int:
        """Append a micro-batch, compacting so that the file count scales with data volume rather than batch count.

        Earlier small writes are periodically compacted before the append, which takes bounded work. Compaction drops
        their labels, but a stream only ever replays its latest micro-batch.
        """
        small_folders = {folder for folder in self._others(label) if folder.small}
        if (
            len({folder.name.partition("/")[0] for folder in small_folders})
            >= MAX_SMALL_WRITES
        ):
            small_writes_df = self._scan(
                [f"{self.path}/{folder.name}" for folder in small_folders]
            )
            compacted, _ = self._write(small_writes_df.hint("rebalance"), None)
            retained = [
                folder for folder in self._commit.folders if folder not in small_folders
            ]
            self._publish(replace(self._commit, folders=retained + compacted))
        return self.append(rows, label)

    def overwrite(
        self,
        rows: DataFrame,
        partitions: Collection[int] | None = None,
        label: str | None = None,
        **properties: Any,
    ) -> int:
        """Overwrite the whole table, or only ``partitions``, and return the number of rows written."""
        written, count = self._write(rows, label)
        if partitions is None:
            commit = replace(self._commit, folders=written, adopted=None, rewritten=[])
        else:
            retained = [
                folder
                for folder in self._commit.folders
                if folder.partition not in partitions
            ]
            rewritten = sorted({*self._commit.rewritten, *partitions})
            commit = replace(
                self._commit, folders=retained + written, rewritten=rewritten
            )
        self._publish(commit, properties)
        return count

    def _others(self, label: str | None) -> list[_DataFolder]:
        """Return the data directories that a write with this label does not replace."""
        return [
            folder
            for folder in self._commit.folders
            if label is None or folder.label != label
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _save(self, rows: DataFrame, path: str, partition_by: list[str]) -> None:
        rows.write.parquet(path, partitionBy=partition_by)

    def _adopted_rows(self, partitions: Collection[int] | None) -> DataFrame | None:
        """Read the adopted Parquet data, excluding partitions that have since been overwritten."""
        rewritten = self._commit.rewritten
        if partitions is None:
            df = self._scan([self._commit.adopted])
            return (
                df.filter(f"NOT {self.partitioning.among(rewritten)}")
                if rewritten
                else df
            )
        remaining = set(partitions) - set(rewritten)
        return (
            self._scan([self._commit.adopted]).filter(
                self.partitioning.among(remaining)
            )
            if remaining
            else None
        )

    def _in_layout(self, rows: DataFrame) -> DataFrame:
        """Align ``rows`` to the table schema by column name and apply the table's partitioning, if any."""
        missing_columns = set(self.further_columns) - set(rows.columns)
        if missing_columns:
            rows = rows.withColumns(
                {
                    name: F.lit(None).cast(self.schema[name].dataType)
                    for name in missing_columns
                }
            )
        columns = list(map(quoted, self.schema.names))
        projected_df = rows.selectExpr(*columns)
        if projected_df.schema.simpleString() != self.schema.simpleString():
            raise ContractError(
                f"{self.path} takes {self.schema.simpleString()}, not {projected_df.schema.simpleString()}"
            )
        if not self.partitioning:
            return projected_df
        if _PARTITION_COLUMN not in rows.columns:
            rows = rows.selectExpr(
                "*", f"{self.partitioning.expression} AS {_PARTITION_COLUMN}"
            )
            if self.partitioning.rebalance:
                rows = rows.hint(
                    "rebalance", _PARTITION_COLUMN, *{SALT_COLUMN} & set(rows.columns)
                )
        rows = rows.selectExpr(*columns, _PARTITION_COLUMN)
        sorted_by = self.partitioning.sorted_by
        return (
            rows.sortWithinPartitions(_PARTITION_COLUMN, sorted_by)
            if sorted_by
            else rows
        )

    def _write(
        self, rows: DataFrame, label: str | None
    ) -> tuple[list[_DataFolder], int]:
        """Write ``rows`` to a new, uncommitted directory and check NOT NULL constraints, since Parquet does not."""
        rows = self._in_layout(rows)
        dir_name = f"v{self.version + 1}-{uuid.uuid4().hex}"
        null_check = " OR ".join(
            f"{quoted(column.name)} IS NULL"
            for column in self.schema
            if not column.nullable
        )
        observation = Observation()
        rows = rows.observe(
            observation,
            F.expr("count(*) AS rows"),
            F.expr(f"count_if({null_check or 'false'}) AS incomplete"),
        )
        self._save(
            rows,
            f"{self.path}/{dir_name}",
            [_PARTITION_COLUMN] if self.partitioning else [],
        )
        count, violation_count = observation.get.values()
        if violation_count:
            raise ContractError(
                f"{violation_count} rows have a null in a not-null column of {self.path}"
            )
        is_small = count < SMALL_WRITE_ROWS
        if not self.partitioning:
            return [_DataFolder(dir_name, None, label, is_small)], count
        partition_dirs = self._files.subfolders(f"{self.path}/{dir_name}")
        return [
            _DataFolder(
                f"{dir_name}/{subdir}",
                int(subdir.removeprefix(f"{_PARTITION_COLUMN}=")),
                label,
                is_small,
            )
            for subdir in partition_dirs
        ], count

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"

    def _load(self, version: int) -> _Commit:
        metadata = json.loads(self._files.read_text(self._commit_file(version)))
        metadata["folders"] = [_DataFolder(**folder) for folder in metadata["folders"]]
        metadata["partitioning"] = metadata["partitioning"] and Partitioning(
            **metadata["partitioning"]
        )
        return _Commit(**metadata)

    def _publish(
        self, commit: _Commit, properties: dict[str, Any] | None = None
    ) -> None:
        commit = replace(commit, properties={**commit.properties, **(properties or {})})
        if not self._files.publish_text(
            self._commit_file(self.version + 1), json.dumps(asdict(commit))
        ):
            raise ConcurrentWriteError(
                f"{self.path} changed after version {self.version} was opened"
            )
        self.version, self._commit = self.version + 1, commit
