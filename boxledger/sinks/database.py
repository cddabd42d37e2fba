"""Write a catalog to a SQL database over JDBC and read it back.

Spark commits each partition independently and may retry a task after executor loss even if it already committed. The
duplicate rows then violate the primary key, and the write is retried with only the rows that are still missing.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, nullcontext, suppress
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from boxledger.catalog import Catalog
from boxledger.frames import empty_frame
from boxledger.schema import TABLES, Table
from boxledger.session import run_concurrently, is_single_process
from boxledger.workspace import materialize

_log = logging.getLogger(__name__)

_SETTINGS_PREFIX = "spark.boxledger.database."
_TRANSFER_OPTIONS = {"batchsize": "10000", "fetchsize": "10000"}
_MAX_WRITE_ATTEMPTS = 3

# Audit table holding each load's counts, keyed by the SHA-256 of the load id.
_LOADS_TABLE = "catalog_loads"
_LOADS_TABLE_SCHEMA = "load_key CHAR(64) NOT NULL PRIMARY KEY, breed_count BIGINT, image_count BIGINT, box_count BIGINT"
_MANAGED_TABLES = (*(table.name for table in TABLES), _LOADS_TABLE)
# Change types stored in a staging table's `effect` column.
_INSERT, _UPDATE, _DELETE = range(3)


@dataclass(frozen=True)
class Database:
    """A SQL database used to store the four catalog tables.

    Attributes:
        url: a JDBC URL.
        properties: `user`, `password` and any other JDBC properties or Spark JDBC options.
        connections: maximum number of concurrent connections per table.
        column_names: column name overrides for the database. For example, PostgreSQL reserves `xmin` and `xmax`.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    column_names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Return the database configured by `spark.boxledger.database.url`, or None if it is unset.

        Under the same prefix, `connections` sets the connection limit and `column.<name>` overrides a column name. All
        other keys become JDBC properties.
        """
        settings = {
            name.removeprefix(_SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(_SETTINGS_PREFIX)
        }
        if "url" not in settings:
            return None
        url = settings.pop("url")
        connections = int(settings.pop("connections", cls.connections))
        columns = {
            key.removeprefix("column."): settings.pop(key)
            for key in [*settings]
            if key.startswith("column.")
        }
        return cls(url, settings, connections, columns)

    def write_catalog(self, catalog: Catalog, resume: bool = False) -> None:
        """Write all four tables, preserving ids. Parent tables are written first, and sibling tables in parallel.

        Missing tables are created. Existing tables must be empty unless `resume` is set, in which case they are assumed
        to hold part of this same catalog from an interrupted write.
        """
        self._prepare_tables(catalog.spark, may_have_rows=resume)
        for _, siblings in groupby(
            catalog.tables().items(), key=lambda item: item[0].parent
        ):
            writes = (partial(self._fill, table, df, resume) for table, df in siblings)
            run_concurrently(catalog.spark, *writes)

    def publish_changes(
        self, before: Catalog, after: Catalog, load_id: str, counts: Sequence[int]
    ) -> None:
        """Atomically apply the diff from `before` to `after` and record the load. Other rows are not modified.

        Spark writes the changed rows to staging tables, and a single transaction applies them. Replaying an already
        recorded load fails with a primary key violation and changes nothing.
        """
        spark, suffix = after.spark, uuid.uuid4().hex[:12]
        staging = [
            replace(
                t,
                name=f"{t.name}_{suffix}",
                columns={**t.columns, "effect": LongType()},
            )
            for t in TABLES
        ]
        changes = map(_diff_rows, TABLES, before, after)
        deletes, updates, inserts = zip(*map(self._change_statements, TABLES, staging))
        audit_insert = f"INSERT INTO {_LOADS_TABLE} VALUES ('{_hash_load_id(load_id)}', {', '.join(f'{count:d}' for count in counts)})"

        self._prepare_tables(spark, may_have_rows=True)
        self._execute(
            spark,
            (f"CREATE TABLE {table.name} ({self._layout(table)})" for table in staging),
        )
        try:
            run_concurrently(
                spark,
                *(
                    partial(self._fill, table, df)
                    for table, df in zip(staging, changes)
                ),
            )
            self._execute(
                spark,
                [
                    audit_insert,
                    *reversed(deletes),
                    *chain.from_iterable(zip(updates, inserts)),
                ],
            )
        finally:
            self._execute(spark, (f"DROP TABLE {table.name}" for table in staging))

    def recorded_load(
        self, spark: SparkSession, load_id: str
    ) -> tuple[int, int, int] | None:
        """Return the counts that `publish_changes` recorded for `load_id`, or None if that load has not committed."""
        if _LOADS_TABLE not in self._existing_tables(spark):
            return None
        count_columns = "breed_count, image_count, box_count"
        query = f"(SELECT {count_columns} FROM {_LOADS_TABLE} WHERE load_key = '{_hash_load_id(load_id)}') recorded"
        return spark.read.jdbc(
            self.url, query, properties=dict(self.properties)
        ).first()

    def read_catalog(self, spark: SparkSession) -> Catalog:
        """Read the four tables in parallel, each partitioned by its `key_quantiles`. Missing tables are read as empty."""
        existing = self._existing_tables(spark)

        def read_or_empty(table: Table) -> DataFrame:
            return (
                self._read(spark, table)
                if table.name in existing
                else empty_frame(spark, table.schema)
            )

        return Catalog(
            *run_concurrently(
                spark, *(partial(read_or_empty, table) for table in TABLES)
            )
        )

    def define_view(
        self, spark: SparkSession, name: str, query: str, replace_existing: bool = False
    ) -> None:
        """Create a view. An existing view with the same name is kept unless `replace_existing` is set."""
        exists = name in self._existing_tables(spark, [name], "WHERE 1 = 0")
        if replace_existing or not exists:
            self._execute(
                spark,
                [
                    *([f"DROP VIEW {name}"] if exists else []),
                    f"CREATE VIEW {name} AS {query}",
                ],
            )

    def read_view(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a view in a single task, so the database evaluates it only once."""
        return spark.read.jdbc(
            self.url, name, properties={**_TRANSFER_OPTIONS, **self.properties}
        )

    def key_quantiles(self, spark: SparkSession, table: Table) -> list[int]:
        """Return ascending key boundaries for at most `connections` partitions, none over 25% above an even split.

        The key range with the most rows is bisected until all ranges are small enough. The database counts rows using
        the primary key index and portable SQL, so no table rows are fetched.
        """
        key = self._column(table.key)
        with self.connect(spark) as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:

            def query_range_stats(condition: str) -> tuple[int, int, int]:
                result_set = jdbc_statement.executeQuery(
                    f"SELECT COUNT(*), MIN({key}), MAX({key}) FROM {table.name} {condition}"
                )
                result_set.next()
                return (
                    result_set.getLong(1),
                    result_set.getLong(2),
                    result_set.getLong(3),
                )

            ranges = [query_range_stats("")]
            total_rows = ranges[0][0]
            while (largest_range := max(ranges))[0] > max(
                total_rows // (4 * self.connections), 1
            ):
                ranges.remove(largest_range)
                _, min_key, max_key = largest_range
                halves = (min_key, (min_key + max_key) // 2), (
                    (min_key + max_key) // 2 + 1,
                    max_key,
                )
                ranges += [
                    query_range_stats(f"WHERE {key} BETWEEN {lower} AND {upper}")
                    for lower, upper in halves
                ]

        lower_bounds, cumulative_rows = {}, 0
        for count, min_key, _ in sorted(ranges, key=itemgetter(1)):
            lower_bounds.setdefault(
                cumulative_rows * self.connections // max(total_rows, 1), min_key
            )
            cumulative_rows += count
        return list(lower_bounds.values())[1:]

    def table_definition(self, table: Table) -> list[str]:
        """Return the DDL statements that create a table with its constraints and lookup indexes.

        Text keys get no UNIQUE constraint because database collations may ignore case or trailing spaces, while the
        catalog treats both as significant.
        """
        db_column = self._column
        clauses = [self._layout(table)]
        clauses += [
            f"UNIQUE ({db_column(name)})"
            for name in table.natural_keys
            if not table.is_text(name)
        ]
        for name, values in table.domains.items():
            clauses.append(
                f"CHECK ({db_column(name)} IN ({', '.join(map(repr, values))}))"
            )
        if table.parent:
            parent_key = db_column(table.parent.key)
            clauses.append(
                f"FOREIGN KEY ({parent_key}) REFERENCES {table.parent.name} ({parent_key})"
            )
        indexes = (
            f"CREATE INDEX {table.name}_by_{name} ON {table.name} ({db_column(name)})"
            for name in table.lookups
        )
        return [f"CREATE TABLE {table.name} ({', '.join(clauses)})", *indexes]

    def connect(self, spark: SparkSession) -> closing:
        """Open a JDBC connection from the Spark driver, for use in a `with` statement."""
        properties = spark._jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        return closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        )

    def _existing_tables(
        self,
        spark: SparkSession,
        names: Sequence[str] = _MANAGED_TABLES,
        condition: str = "",
    ) -> dict[str, bool]:
        """Map each table in `names` that exists to whether it has any rows matching `condition`."""
        existing = {}
        with self.connect(spark) as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            jdbc_statement.setMaxRows(1)
            for name in names:
                with suppress(Py4JJavaError):
                    existing[name] = jdbc_statement.executeQuery(
                        f"SELECT 1 FROM {name} {condition}"
                    ).next()
        return existing

    def _prepare_tables(self, spark: SparkSession, may_have_rows: bool) -> None:
        existing = self._existing_tables(spark)
        if not may_have_rows and (
            non_empty := [name for name, has_rows in existing.items() if has_rows]
        ):
            raise ValueError(f"The database table {non_empty[0]} is not empty.")
        definitions = {table.name: self.table_definition(table) for table in TABLES}
        definitions[_LOADS_TABLE] = [
            f"CREATE TABLE {_LOADS_TABLE} ({_LOADS_TABLE_SCHEMA})"
        ]
        self._execute(
            spark,
            (
                sql
                for name in definitions
                if name not in existing
                for sql in definitions[name]
            ),
        )

    def _change_statements(self, table: Table, staging: Table) -> tuple[str, str, str]:
        """Return portable DELETE, UPDATE and INSERT statements that merge a staging table into its target."""
        key, *non_key_columns = columns = [self._column(name) for name in table.columns]
        name = table.name
        column_list = ", ".join(columns)
        staged_by_effect = f"FROM {staging.name} WHERE effect ="
        staged_by_key = f"FROM {staging.name} staged WHERE staged.{key} = {name}.{key}"
        assignments = (
            f"{column} = (SELECT staged.{column} {staged_by_key})"
            for column in non_key_columns
        )
        return (
            f"DELETE FROM {name} WHERE {key} IN (SELECT {key} {staged_by_effect} {_DELETE})",
            f"UPDATE {name} SET {', '.join(assignments)} WHERE {key} IN (SELECT {key} {staged_by_effect} {_UPDATE})",
            f"INSERT INTO {name} ({column_list}) SELECT {column_list} {staged_by_effect} {_INSERT}",
        )

    def _fill(self, table: Table, df: DataFrame, may_have_rows: bool = False) -> None:
        for attempt in range(1, _MAX_WRITE_ATTEMPTS + 1):
            if may_have_rows or attempt > 1:
                existing_keys_df = self._read(df.sparkSession, table).select(table.key)
                df = materialize(df.join(existing_keys_df, table.key, "left_anti"))
            partitioned_df = df.select(*table.columns).repartition(
                self.connections, table.key
            )
            renamed_df = partitioned_df.sortWithinPartitions(table.key).toDF(
                *map(self._column, table.columns)
            )
            try:
                return renamed_df.write.jdbc(
                    self.url,
                    table.name,
                    "append",
                    {**_TRANSFER_OPTIONS, **self.properties},
                )
            except Py4JJavaError:
                if attempt == _MAX_WRITE_ATTEMPTS:
                    raise
                _log.warning(
                    "Writing %s failed; trying again with the rows that it still lacks.",
                    table.name,
                )

    def _read(self, spark: SparkSession, table: Table) -> DataFrame:
        key = self._column(table.key)
        options = {**_TRANSFER_OPTIONS, **self.properties}
        bounds = [-(2**63), *self.key_quantiles(spark, table), 2**63]
        predicates = [
            f"{key} BETWEEN {start} AND {end - 1}" for start, end in pairwise(bounds)
        ]
        df = spark.read.jdbc(
            self.url, table.name, predicates=predicates, properties=options
        )
        cast_columns = (
            df[self._column(column)].cast(dtype).alias(column)
            for column, dtype in table.columns.items()
        )
        return df.select(*cast_columns)

    def _execute(self, spark: SparkSession, statements: Iterable[str]) -> None:
        """Execute the statements in a single transaction."""
        with self.connect(spark) as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    jdbc_statement.execute(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _layout(self, table: Table) -> str:
        """Return the column definitions and primary key clause for a CREATE TABLE statement."""
        columns = (
            f"{self._column(name)} {self._type(table, name)}{' NOT NULL' if name in table.required else ''}"
            for name in table.columns
        )
        return f"{', '.join(columns)}, PRIMARY KEY ({self._column(table.key)})"

    def _column(self, name: str) -> str:
        return self.column_names.get(name, name)

    def _type(self, table: Table, column: str) -> str:
        if not table.is_text(column):
            return "BIGINT"
        code_points = table.max_chars.get(column) or max(
            map(len, table.domains[column])
        )
        # Derby measures string length in UTF-16 code units, and one code point can take two.
        return (
            f"VARCHAR({code_points * (2 if self.url.startswith('jdbc:derby:') else 1)})"
        )


def _hash_load_id(load_id: str) -> str:
    return hashlib.sha256(load_id.encode()).hexdigest()


def _diff_rows(table: Table, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows that differ between two versions of a table, with the change type in `effect`."""
    row = F.struct(*table.columns)
    old_df = before.select(table.key, row.alias("old"))
    new_df = after.select(table.key, row.alias("new"))
    effect = (
        F.when(F.isnull("old"), _INSERT)
        .when(F.isnull("new"), _DELETE)
        .otherwise(_UPDATE)
    )
    changed_df = old_df.join(new_df, table.key, "full").where(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    return changed_df.select(
        F.coalesce("new", "old").alias("row"), effect.alias("effect")
    ).select("row.*", "effect")


@contextmanager
def given_or_in_process(
    spark: SparkSession, database: Database | None
) -> Iterator[Database]:
    """Yield `database`, falling back to the one in the session config and then to an `in_process_database`."""
    database = database or Database.from_settings(spark)
    with (
        nullcontext(database) if database else in_process_database(spark)
    ) as resolved_database:
        yield resolved_database


@contextmanager
def in_process_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database and drop it on exit. Derby ships with Spark and opens no port."""
    if not is_single_process(spark):
        raise RuntimeError(
            f"Executors cannot see an in-process database; set {_SETTINGS_PREFIX}url."
        )
    # Prevent Derby from writing a log file to the working directory.
    system_properties = spark._jvm.java.lang.System.getProperties()
    system_properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:boxledger_{uuid.uuid4().hex}"
    try:
        yield Database(url, {"create": "true"})
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            Database(url, {"drop": "true"}).connect(spark)
