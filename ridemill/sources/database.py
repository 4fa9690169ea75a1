"""Read from and write to a relational database over JDBC.

Tasks write in parallel to a dedicated staging table, then a single database transaction loads the
rows into the target table. Uses standard SQL and targets PostgreSQL 15 or later and Derby.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import java_method, lit, monotonically_increasing_id, struct

from ridemill.functions.text import fingerprint
from ridemill.scratch import checkpoint

URL_SETTING = "spark.ridemill.jdbc.url"
URL_ENV_VAR = "RIDEMILL_JDBC_URL"

_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "string": "TEXT",
}


def quote_identifier(name: str) -> str:
    """Quote a table or column name as a SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


def _format_columns(
    columns: Sequence[str], template: str = "{0}", separator: str = ", "
) -> str:
    return separator.join(template.format(quote_identifier(name)) for name in columns)


def _key_join_condition(key_columns: Sequence[str]) -> str:
    return _format_columns(key_columns, "t.{0} = s.{0}", " AND ")


class Database:
    """JDBC client that limits each read or write to ``max_connections`` concurrent tasks."""

    def __init__(self, spark: SparkSession, url: str, max_connections: int = 8):
        self._spark = spark
        self._url = url
        self._connections = max_connections

    @classmethod
    def from_configuration(cls, spark: SparkSession) -> Database:
        """Create a client from the session's JDBC URL setting, falling back to the environment."""
        url = spark.conf.get(URL_SETTING, None) or os.environ.get(URL_ENV_VAR)
        if not url:
            raise ValueError(
                f"No database is configured: set {URL_SETTING} or {URL_ENV_VAR}"
            )
        return cls(spark, url)

    def has_table(self, table: str) -> bool:
        """Return whether the table exists in the connection's schema."""
        with self._connect() as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), table, None
            )
            while result_set.next():
                if result_set.getString("TABLE_NAME") == table:
                    return True
        return False

    def read_query(self, query: str, split_by: str | None = None) -> DataFrame:
        """Read a query result, optionally range-partitioned on the integer column ``split_by``."""
        reader = self._reader(query)
        if split_by is not None:
            column = quote_identifier(split_by)
            lower_bound, upper_bound = self._first_row(
                f"SELECT MIN({column}), MAX({column}) FROM ({query}) answer"
            )
            if lower_bound != upper_bound:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                    numPartitions=self._connections,
                )
        return reader.load()

    def read_table(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read all rows of a table."""
        return self.read_query(f"SELECT * FROM {quote_identifier(table)}", split_by)

    def replace(self, table: str, df: DataFrame) -> None:
        """Create or replace a table, including its schema, in one transaction."""
        indexed_df = checkpoint(df.withColumn("_row_no", monotonically_increasing_id()))
        with self._staged(indexed_df, ["_row_no"]) as staging_table:
            drop_statements = (
                [f"DROP TABLE {quote_identifier(table)}"]
                if self.has_table(table)
                else []
            )
            self._transact(
                *drop_statements, *self._create_from(staging_table, table, df)
            )

    def upsert(self, table: str, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert rows by key in one transaction, creating the table if it does not exist.

        Target columns missing from ``df`` keep their values. Identical rows are deduplicated.
        Rows with the same key but different values raise ``ValueError`` before any write.
        """
        row_hash = fingerprint(struct("*")).alias("_content")
        version_counts_df = (
            df.select(*key_columns, row_hash).distinct().groupBy(*key_columns).count()
        )
        if (
            conflict := version_counts_df.filter("count > 1")
            .select(*key_columns)
            .first()
        ):
            raise ValueError(
                f"The rows for {table} disagree on the key {conflict.asDict()}"
            )
        with self._staged(df, key_columns) as staging_table:
            if not self.has_table(table):
                self._transact(
                    *self._create_from(staging_table, table, df, key_columns)
                )
                return
            set_clause = _format_columns(
                [name for name in df.columns if name not in key_columns], "{0} = s.{0}"
            )
            self._transact(
                f"MERGE INTO {quote_identifier(table)} t USING {staging_table} s ON {_key_join_condition(key_columns)}"
                + (f" WHEN MATCHED THEN UPDATE SET {set_clause}" if set_clause else "")
                + f" WHEN NOT MATCHED THEN INSERT ({_format_columns(df.columns)})"
                f" VALUES ({_format_columns(df.columns, 's.{0}')})"
            )

    def _column_definitions(self, df: DataFrame, key_columns: Sequence[str]) -> str:
        def to_sql_type(name: str, dtype: str) -> str:
            if dtype == "string" and self._url.startswith("jdbc:derby:"):
                # Derby has no TEXT type and cannot compare CLOBs, so key columns use VARCHAR.
                return "VARCHAR(1000)" if name in key_columns else "CLOB"
            return _SQL_TYPES[dtype]

        return ", ".join(
            f"{quote_identifier(name)} {to_sql_type(name, dtype)}"
            for name, dtype in df.dtypes
        )

    def _create_from(
        self,
        staging_table: str,
        table: str,
        df: DataFrame,
        key_columns: Sequence[str] = (),
    ) -> list[str]:
        primary_key = (
            f", PRIMARY KEY ({_format_columns(key_columns)})" if key_columns else ""
        )
        return [
            f"CREATE TABLE {quote_identifier(table)} ({self._column_definitions(df, key_columns)}{primary_key})",
            f"INSERT INTO {quote_identifier(table)} SELECT {_format_columns(df.columns)} FROM {staging_table}",
        ]

    @contextmanager
    def _staged(self, df: DataFrame, key_columns: Sequence[str]) -> Iterator[str]:
        """Write ``df`` to a temporary staging table, deduplicate by key and yield its quoted name.

        A task lost after committing is retried and writes duplicate rows. Each row gets a random
        tiebreaker that, unlike ``rand()``, changes on retry. Only the lowest per key is kept.
        """
        staging_name = f"stage_{uuid.uuid4().hex}"
        staging_table = quote_identifier(staging_name)
        tiebreaker = java_method(lit("java.lang.Math"), lit("random")).cast("double")
        staging_df = df.withColumn("_draw", tiebreaker)
        self._transact(
            f"CREATE TABLE {staging_table} ({self._column_definitions(staging_df, key_columns)})"
        )
        try:
            writer = staging_df.write.options(
                numPartitions=self._connections, batchsize=5000
            )
            writer.jdbc(self._url, staging_table, mode="append")
            keys_query = f"SELECT {_format_columns(key_columns)} FROM {staging_table} GROUP BY {_format_columns(key_columns)}"
            if self._first_row(
                f"SELECT COUNT(*) FROM ({keys_query} HAVING COUNT(*) > 1) repeats"
            )[0]:
                self._transact(
                    f"CREATE INDEX {quote_identifier(staging_name + '_key')} ON {staging_table} ({_format_columns(key_columns)})",
                    f"DELETE FROM {staging_table} t WHERE EXISTS (SELECT 1 FROM {staging_table} s"
                    f' WHERE {_key_join_condition(key_columns)} AND s."_draw" < t."_draw")',
                )
            yield staging_table
        finally:
            self._transact(f"DROP TABLE {staging_table}")

    def _reader(self, query: str) -> DataFrameReader:
        return self._spark.read.format("jdbc").options(
            url=self._url,
            dbtable=f"({query}) answer",
            preferTimestampNTZ=True,
            fetchsize=10_000,
        )

    def _connect(self):
        return closing(self._spark._jvm.java.sql.DriverManager.getConnection(self._url))

    def _first_row(self, query: str) -> list:
        with self._connect() as connection:
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return [
                result_set.getObject(i + 1)
                for i in range(result_set.getMetaData().getColumnCount())
            ]

    def _transact(self, *statements: str) -> None:
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
