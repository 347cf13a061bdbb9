"""CSV exports that any standard reader can parse and that round-trip through Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampNTZType

from contractflow.functions.text import quoted
from contractflow.operators.merge import upsert
from contractflow.runtime import default_setting, create_local_df
from contractflow.sinks.table import Table

# RFC 4180 quoting. Surrounding whitespace is preserved; nulls and empty strings are both written as empty fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap the size of each file.
_MAX_ROWS_PER_FILE = 1_000_000
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _read_csv(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    return spark.read.csv(
        paths,
        schema,
        multiLine=True,
        mode="FAILFAST",
        recursiveFileLookup=True,
        **_CSV_OPTIONS,
    )


def _write_csv(df: DataFrame, path: str, partition_by: list[str]) -> None:
    # Casting produces ISO strings with full fractional seconds, which the CSV writer's default format would truncate.
    select_exprs = [
        (
            f"CAST({quoted(column.name)} AS string) AS {quoted(column.name)}"
            if isinstance(column.dataType, DateType | TimestampNTZType)
            else quoted(column.name)
        )
        for column in df.schema
    ]
    writer = df.selectExpr(*select_exprs).write.partitionBy(*partition_by)
    writer.option("maxRecordsPerFile", _MAX_ROWS_PER_FILE).csv(
        path, emptyValue="", **_CSV_OPTIONS
    )


class CsvExport(Table):
    """A table stored as CSV files, each with a header. A failed export leaves the previous one in place."""

    def _scan(self, paths: list[str]) -> DataFrame:
        return _read_csv(self.spark, paths, self.schema)

    def _save(self, rows: DataFrame, path: str, partition_by: list[str]) -> None:
        _write_csv(rows, path, partition_by)


class FeedExports:
    """CSV exports for multiple feeds, written in one Spark job and partitioned by ``data_csv_file``.

    Each run writes a new version (``edition``) to ``<edition>/file=<data_csv_file>/``. The ``index`` table tracks the
    current version of each feed, so a feed that is not part of a run keeps its previous export.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.index = Table(
            spark, f"{path}/index", "contract_id bigint, file string, edition string"
        )

    def replace(self, feeds_df: DataFrame, df: DataFrame) -> None:
        """Overwrite the export of each feed in ``feeds_df`` with its rows from ``df``, joined on ``contract_id``."""
        # Sanitize file names so that one contract's invalid name cannot fail the write for all feeds.
        file_expr = (
            "right(regexp_replace(data_csv_file, '[^A-Za-z0-9./_-]', '_'), 80) AS file"
        )
        edition = uuid.uuid4().hex
        files_df = feeds_df.selectExpr("contract_id", file_expr)
        export_df = df.join(files_df, "contract_id").select(
            *map(quoted, self.schema.names), "file"
        )
        _write_csv(
            export_df.hint("rebalance", "file"), f"{self.path}/{edition}", ["file"]
        )
        self.index.overwrite(
            upsert(
                self.index.read(),
                files_df.withColumn("edition", F.lit(edition)),
                ["contract_id"],
            )
        )

    def read(self) -> DataFrame:
        """Read the current exports of all feeds."""
        index_df = self.index.read()
        (editions,) = index_df.selectExpr("collect_set(edition)").first()
        if not editions:
            return create_local_df(self.spark, [], self.schema)
        # Cap listing parallelism: Spark would launch one task per feed directory, and task startup would dominate.
        with default_setting(
            self.spark,
            _LISTING_PARALLELISM_KEY,
            4 * self.spark.sparkContext.defaultParallelism,
        ):
            df = _read_csv(
                self.spark,
                [f"{self.path}/{edition}" for edition in editions],
                self.schema,
            )
        df = df.selectExpr("*", "split_part(_metadata.file_path, '/', -3) AS edition")
        return df.join(index_df, ["contract_id", "edition"], "left_semi").select(
            *map(quoted, self.schema.names)
        )
