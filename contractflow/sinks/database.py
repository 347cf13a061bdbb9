"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructField, StructType

from contractflow.contract import MAX_TEXT_LENGTH
from contractflow.runtime import (
    UTC_JVM_OPTION,
    checkpoint_with_metrics,
    is_local_mode,
    new_scratch_path,
)
from contractflow.sinks.files import FileSystemClient

JDBC_URL_KEY = "spark.contractflow.jdbc.url"

# Spark type to SQL column type mappings: standard SQL, with overrides for SQL Server.
_STANDARD_TYPES = {
    "string": "VARCHAR({length})",
    "int": "INT",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "identity": "GENERATED BY DEFAULT AS IDENTITY",
}
_SQL_SERVER_TYPES = {
    **_STANDARD_TYPES,
    "string": "NVARCHAR({length})",
    "double": "FLOAT",
    "boolean": "BIT",
    "timestamp_ntz": "DATETIME",
    "identity": "IDENTITY(1,1)",
}
_MAX_LOAD_ATTEMPTS = 3


def identifier(*parts: str) -> str:
    return ".".join('"' + part.replace('"', '""') + '"' for part in parts)


@dataclass(frozen=True)
class Database:
    """A JDBC client limited to ``connections`` concurrent tasks. ``properties`` are JDBC options, e.g. credentials."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000

    def __post_init__(self) -> None:
        # JDBC converts naive timestamps using the JVM's default time zone, which shifts them unless it is UTC.
        time_zone_cls = self.spark._jvm.java.util.TimeZone
        if not time_zone_cls.getDefault().hasSameRules(
            time_zone_cls.getTimeZone("UTC")
        ):
            raise RuntimeError(
                f"start Spark's JVMs with {UTC_JVM_OPTION}, or times would shift in the database"
            )

    @classmethod
    def configured(cls, spark: SparkSession) -> Database:
        """Return the database configured by ``JDBC_URL_KEY``, falling back to an embedded one in local mode."""
        url = spark.conf.get(JDBC_URL_KEY, None)
        return cls(spark, url) if url else cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database in Spark's JVM. It is not accessible to other processes."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {JDBC_URL_KEY}: executors cannot share an embedded database"
            )
        scratch_path = new_scratch_path(spark, "derby")
        scheme, _, path = (
            FileSystemClient(spark, scratch_path).absolute(scratch_path).partition(":")
        )
        db_dir = (
            path
            if scheme == "file"
            else f"{tempfile.mkdtemp(prefix='contractflow-')}/derby"
        )
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{db_dir}.log"
        )
        # Derby inserts into one page at a time, so more connections would only add contention.
        return cls(spark, f"jdbc:derby:{db_dir};create=true", connections=3)

    def execute(self, *statements: str) -> list[int]:
        """Execute statements in one transaction and return the affected row count of each."""
        with self._transaction() as connection:
            jdbc_statement = connection.createStatement()
            update_counts = []
            for statement in statements:
                jdbc_statement.execute(statement)
                update_counts.append(jdbc_statement.getUpdateCount())
            return update_counts

    def call(self, procedure: str, argument: str) -> None:
        """Call a stored procedure with one string argument. ``procedure`` must already be quoted."""
        with self._transaction() as connection:
            statement = connection.prepareCall(f"{{call {procedure}(?)}}")
            statement.setString(1, argument)
            statement.execute()

    def insert_row(self, table: str, **values: str | int | None) -> None:
        """Insert one row into ``table`` (already quoted) using bind parameters. None values use the column default."""
        non_null_values = {
            name: value for name, value in values.items() if value is not None
        }
        columns = ", ".join(map(identifier, non_null_values))
        placeholders = ", ".join("?" * len(non_null_values))
        with self._transaction() as connection:
            statement = connection.prepareStatement(
                f"INSERT INTO {table} ({columns}) VALUES ({placeholders})"
            )
            for position, value in enumerate(non_null_values.values(), 1):
                statement.setObject(position, value)
            statement.executeUpdate()

    def query(self, statement: str) -> DataFrame:
        return self._reader().option("query", statement).load()

    def layout(self, schema: str, table: str) -> StructType | None:
        """Return a table's Spark schema with its declared nullability, or None if the table does not exist."""
        nullable = {}
        with self._transaction() as connection:
            result_set = connection.getMetaData().getColumns(None, schema, table, None)
            while result_set.next():
                # getColumns treats the names as LIKE patterns, in which an underscore matches any character.
                if (
                    result_set.getString(2).lower(),
                    result_set.getString(3).lower(),
                ) == (schema.lower(), table.lower()):
                    nullable[result_set.getString("COLUMN_NAME")] = (
                        result_set.getString("IS_NULLABLE") != "NO"
                    )
        if not nullable:
            return None
        return StructType(
            [
                StructField(c.name, c.dataType, nullable[c.name])
                for c in self.read(schema, table).schema
            ]
        )

    def create_statement(
        self,
        schema: str,
        table: str,
        table_schema: StructType,
        identity: str | None = None,
    ) -> str:
        """Build the CREATE TABLE statement. String columns use their ``length`` metadata, or ``MAX_TEXT_LENGTH``."""
        types = _SQL_SERVER_TYPES if self._is_sql_server else _STANDARD_TYPES

        def build_column_ddl(column: StructField) -> str:
            name = identifier(column.name)
            spark_type = column.dataType.simpleString()
            length = column.metadata.get("length", MAX_TEXT_LENGTH)
            if column.name == identity:
                return f"{name} {types[spark_type]} {types['identity']} PRIMARY KEY"
            if (
                column.nullable
                and spark_type == "string"
                and self.url.startswith("jdbc:derby")
            ):
                # Spark sends null strings to Derby as CLOBs, which a VARCHAR column rejects.
                return f"{name} CLOB({length})"
            return f"{name} {types[spark_type].format(length=length)}{'' if column.nullable else ' NOT NULL'}"

        return f"CREATE TABLE {identifier(schema, table)} ({', '.join(map(build_column_ddl, table_schema))})"

    def ensure_table(
        self,
        schema: str,
        table: str,
        table_schema: StructType,
        identity: str | None = None,
        index: Sequence[str] = (),
    ) -> StructType:
        """Create the database schema and the table, with its ``index``, if missing. Return the actual table schema."""
        existing_schema = self.layout(schema, table)
        if existing_schema is not None:
            return existing_schema
        with self._transaction() as connection:
            has_schema = connection.getMetaData().getSchemas(None, schema).next()
        create_schema = [] if has_schema else [f"CREATE SCHEMA {identifier(schema)}"]
        index_target = (
            f"{identifier(schema, table)} ({', '.join(map(identifier, index))})"
        )
        create_index = (
            [f"CREATE INDEX {identifier(f'{table}_key')} ON {index_target}"]
            if index
            else []
        )
        self.execute(
            *create_schema,
            self.create_statement(schema, table, table_schema, identity),
            *create_index,
        )
        return table_schema

    def reload(self, schema: str, table: str, df: DataFrame) -> int:
        """Truncate a table, insert ``df`` by column name and return the row count.

        Each task commits independently, so a task that fails just after committing inserts duplicates when retried.
        A row count check against the database detects this, and the whole load is retried.
        """
        qualified_name = identifier(schema, table)
        df, (expected_count,) = checkpoint_with_metrics(df, "count(*)")
        for _ in range(_MAX_LOAD_ATTEMPTS):
            self.execute(f"TRUNCATE TABLE {qualified_name}")
            self._insert(qualified_name, df)
            if (
                self.query(f"SELECT COUNT(*) AS stored FROM {qualified_name}").first()[
                    0
                ]
                == expected_count
            ):
                return expected_count
        raise RuntimeError(
            f"{qualified_name} doesn't hold the {expected_count} rows that were sent to it"
        )

    @contextmanager
    def work_table(self, schema: str, df: DataFrame) -> Iterator[tuple[str, int]]:
        """Load ``df`` into a temporary staging table, yield its quoted name and row count, and drop it on exit."""
        temp_table = f"load_{uuid.uuid4().hex}"
        self.execute(self.create_statement(schema, temp_table, df.schema))
        try:
            yield identifier(schema, temp_table), self.reload(schema, temp_table, df)
        finally:
            self.execute(f"DROP TABLE {identifier(schema, temp_table)}")

    def append(
        self,
        schema: str,
        table: str,
        df: DataFrame,
        id_seed: tuple[str, int] | None = None,
    ) -> int:
        """Append ``df`` in a single transaction and return the row count.

        To insert explicit ids, pass ``id_seed``: the identity column and the value to reseed it with afterwards.
        """
        target = identifier(schema, table)
        columns = ", ".join(map(identifier, df.columns))
        with self.work_table(schema, df) as (temp_table, row_count):
            statements = [
                f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {temp_table}"
            ]
            if id_seed and self._is_sql_server:
                reseed = f"""DBCC CHECKIDENT ('{target.replace("'", "''")}', RESEED, {id_seed[1]})"""
                statements = [
                    f"SET IDENTITY_INSERT {target} ON",
                    *statements,
                    f"SET IDENTITY_INSERT {target} OFF",
                    reseed,
                ]
            elif id_seed:
                statements.append(
                    f"ALTER TABLE {target} ALTER COLUMN {identifier(id_seed[0])} RESTART WITH {id_seed[1]}"
                )
            self.execute(*statements)
        return row_count

    def merge(
        self,
        target: str,
        source: str,
        keys: Sequence[str],
        values: Mapping[str, str],
        string_keys: Sequence[str] = (),
    ) -> int:
        """Upsert ``source`` into ``target`` (both already quoted) in one transaction and return the affected row count.

        ``values`` maps the target's non-key columns to SQL expressions, with the source aliased as ``staged``. Inserts
        run as a separate statement, because Derby's MERGE fails when it has to generate identity values. SQL
        comparisons ignore trailing spaces, so ``string_keys`` are also matched on length.
        """
        column_exprs = {**{key: f"staged.{identifier(key)}" for key in keys}, **values}
        length_fn = "DATALENGTH" if self._is_sql_server else "LENGTH"
        join_condition = " AND ".join(
            [f"stored.{identifier(key)} = {column_exprs[key]}" for key in keys]
            + [
                f"{length_fn}(stored.{identifier(key)}) = {length_fn}({column_exprs[key]})"
                for key in string_keys
            ]
        )
        assignments = ", ".join(
            f"{identifier(name)} = {value}" for name, value in values.items()
        )
        update_sql = (
            f"MERGE INTO {target} stored USING {source} staged ON {join_condition} "
            f"WHEN MATCHED THEN UPDATE SET {assignments}{';' if self._is_sql_server else ''}"
        )
        insert_sql = (
            f"INSERT INTO {target} ({', '.join(map(identifier, column_exprs))}) SELECT {', '.join(column_exprs.values())} "
            f"FROM {source} staged LEFT JOIN {target} stored ON {join_condition} WHERE stored.{identifier(keys[0])} IS NULL"
        )
        return sum(self.execute(update_sql, insert_sql))

    def read(self, schema: str, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table. ``split_by`` names an integer column used to range-partition the read across connections."""
        qualified_name = identifier(schema, table)
        reader = self._reader().option("dbtable", qualified_name)
        if split_by:
            column = identifier(split_by)
            low, high = self.query(
                f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {qualified_name}"
            ).first()
            if low is not None:
                reader.options(
                    partitionColumn=split_by,
                    lowerBound=low,
                    upperBound=high,
                    numPartitions=self.connections,
                )
        return reader.load()

    @property
    def _is_sql_server(self) -> bool:
        return self.url.startswith("jdbc:sqlserver")

    def _reader(self) -> DataFrameReader:
        options = {
            "fetchsize": self.batch_rows,
            "preferTimestampNTZ": True,
            **self.properties,
        }
        return self.spark.read.format("jdbc").options(url=self.url, **options)

    def _insert(self, qualified_name: str, df: DataFrame) -> None:
        options = {
            "batchsize": self.batch_rows,
            "numPartitions": self.connections,
            **self.properties,
        }
        df.write.format("jdbc").mode("append").options(
            url=self.url, dbtable=qualified_name, **options
        ).save()

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            if not connection.isClosed():
                connection.rollback()
            raise
        finally:
            connection.close()
