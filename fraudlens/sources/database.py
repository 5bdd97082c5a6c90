"""JDBC access to the stored tables and the enriched view in an external relational database.

Uses standard SQL compatible with both PostgreSQL and Apache Derby. Timestamps are transferred as
strings because JDBC would shift them by the JVM time zone. Derby itself needs a JVM time zone
without daylight saving, such as UTC, or it shifts timestamps that fall in the DST gap.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import urlparse
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import schema
from fraudlens.operators.enrichment import (
    DISPLAY_COLUMNS,
    FEATURE_SQL,
    JOINED_COLUMNS,
    VIEW_COLUMNS,
    VIEW_NAME,
    add_features,
    joined_sql,
)
from fraudlens.operators.slices import Request
from fraudlens.runtime import is_local
from fraudlens.schema import MERCHANTS, STORED_TABLES, TXNS, ColumnRules, Table
from fraudlens.sources.scratch import scratch_path
from fraudlens.sources.tables import Tables
from fraudlens.sources.warehouse import validate_identifier

TEST_JDBC_URL_SETTING = "spark.fraudlens.trialJdbcUrl"

# The longest string type that Derby can compare and sort.
_TEXT_TYPE = "VARCHAR(32672)"
_COLUMN_TYPES = {
    schema.TEXT: _TEXT_TYPE,
    schema.INTEGER: "INTEGER",
    schema.COORDINATE: "DOUBLE PRECISION",
    schema.MONEY: "NUMERIC(10,2)",
    schema.TIMESTAMP: "TIMESTAMP",
    schema.LABEL: "BOOLEAN",
}
_TRANSFER_TYPES = _COLUMN_TYPES | {schema.TIMESTAMP: "VARCHAR(32)"}

# Feature expressions for clients that query the view directly. 7 January 1900 was a Sunday.
_FEATURES = {
    "log_amount": "LN(CAST(1 + amount AS DOUBLE PRECISION))",
    "geo_delta": FEATURE_SQL["geo_delta"],
}
_POSTGRES_TIME = {
    part: f"CAST(EXTRACT({part} FROM txn_ts) AS INTEGER)" for part in ("hour", "dow")
}
_DERBY_DAYS = "{fn TIMESTAMPDIFF(SQL_TSI_DAY, DATE('1900-01-07'), DATE(txn_ts))}"
_DERBY_TIME = {
    "hour": "HOUR(txn_ts)",
    "dow": f"CAST(MOD(MOD({_DERBY_DAYS}, 7) + 7, 7) AS INTEGER)",
}


def _quote_literal(text: str) -> str:
    """Quote `text` as a SQL string literal, since Spark's JDBC reader cannot bind parameters."""
    return "'" + text.replace("'", "''") + "'"


@dataclass(frozen=True)
class Database:
    """A database schema (`namespace`) at a JDBC `url`.

    `connections` limits the number of concurrent connections. `properties` holds connection
    settings such as `user` and `password`.
    """

    spark: SparkSession
    url: str = field(repr=False)
    namespace: str = "payments"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Database":
        """Return a unique namespace for test runs, at the URL in `spark.fraudlens.trialJdbcUrl`.

        In local mode, an unset URL falls back to an embedded Derby database.
        """
        url = spark.conf.get(TEST_JDBC_URL_SETTING, None)
        if not url and not is_local(spark):
            raise RuntimeError(
                f"Set {TEST_JDBC_URL_SETTING} to a database that all executors reach"
            )
        if not url:
            derby_path = urlparse(scratch_path(spark, "derby")).path
            spark._jvm.System.setProperty(
                "derby.stream.error.file", f"{derby_path}.log"
            )
            spark._jvm.System.setProperty("derby.storage.pageCacheSize", "8000")
            url = f"jdbc:derby:{derby_path};create=true"
        return cls(spark, url, f"fraudlens_scratch_{uuid4().hex[:12]}")

    @property
    def is_postgres(self) -> bool:
        return self.url.startswith("jdbc:postgresql:")

    def qualified(self, name: str) -> str:
        return f"{validate_identifier(self.namespace)}.{validate_identifier(name)}"

    def read(self, query: str, predicates: Sequence[str] | None = None) -> DataFrame:
        """Read the result of `query`, with one partition for each of `predicates`."""
        return self.spark.read.jdbc(
            self.url,
            f"({query}) fetched",
            predicates=predicates,
            properties=dict(self.properties),
        )

    def execute(self, statements: Sequence[str]) -> None:
        """Execute `statements` atomically in a single transaction."""
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as cursor:
            for statement in statements:
                cursor.execute(statement)

    def has(self, name: str | None = None) -> bool:
        """Return whether the table or view `name` exists, or the namespace if `name` is None."""
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            fold_case = (
                str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
            )
            if name is None:
                return metadata.getSchemas(None, fold_case(self.namespace)).next()
            return metadata.getTables(
                None, fold_case(self.namespace), fold_case(name), None
            ).next()

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        jdbc_properties = java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, jdbc_properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def _build_check_constraints(table: Table, rules: ColumnRules) -> dict[str, str]:
    return {
        f"{table.name}_{c.column}_rule": f"CHECK ({c.condition})"
        for c in rules.checks(table)
    }


def _create_table_sql(database: Database, table: Table, rules: ColumnRules) -> str:
    clauses = [f"{f.name} {_COLUMN_TYPES[f.type]} NOT NULL" for f in table.fields]
    clauses.append(f"PRIMARY KEY ({table.key})")
    clauses += [
        f"CONSTRAINT {name} {check}"
        for name, check in _build_check_constraints(table, rules).items()
    ]
    clauses += [
        f"FOREIGN KEY ({parent.key}) REFERENCES {database.qualified(parent.name)}"
        for parent in table.parents
    ]
    return f"CREATE TABLE {database.qualified(table.name)} ({', '.join(clauses)})"


def create_tables(database: Database, rules: ColumnRules) -> None:
    """Create the namespace, the tables with their constraints, and the view, where missing."""
    txns, merchants, view = map(
        database.qualified, (TXNS.name, MERCHANTS.name, VIEW_NAME)
    )
    ddl_by_name = {
        table.name: [_create_table_sql(database, table, rules)]
        for table in STORED_TABLES
    }
    ddl_by_name[TXNS.name].append(
        f"CREATE INDEX txns_by_vehicle ON {txns} (vehicle_id, txn_ts)"
    )
    join_query = joined_sql(
        f"{txns} facts JOIN {merchants} dimension USING (merchant_id)"
    )
    features = _FEATURES | (_POSTGRES_TIME if database.is_postgres else _DERBY_TIME)
    # Quote the feature names because HOUR is a reserved word.
    columns = [
        *JOINED_COLUMNS,
        *(f'{features[name]} AS "{name}"' for name in FEATURE_SQL),
    ]
    view_query = f"SELECT {', '.join(columns)}, is_fraud FROM ({join_query}) joined"
    ddl_by_name[VIEW_NAME] = [f"CREATE VIEW {view} AS {view_query}"]
    statements = [] if database.has() else [f"CREATE SCHEMA {database.namespace}"]
    for name, ddl_statements in ddl_by_name.items():
        statements += [] if database.has(name) else ddl_statements
    database.execute(statements)


def _build_clear_statements(database: Database) -> list[str]:
    """Build SQL to empty the tables. TRUNCATE is only assumed to be transactional on PostgreSQL."""
    children_first = [
        database.qualified(table.name) for table in reversed(STORED_TABLES)
    ]
    if database.is_postgres:
        return [f"TRUNCATE {', '.join(children_first)}"]
    return [f"DELETE FROM {name}" for name in children_first]


def _build_reload_statements(
    database: Database, table: Table, staging: str, rules: ColumnRules
) -> list[str]:
    """Build SQL to recreate the load-date-dependent check constraints and insert staged rows."""
    target = database.qualified(table.name)
    alter_statements = [
        f"ALTER TABLE {target} {clause}"
        for name, check in _build_check_constraints(table, rules).items()
        for clause in (f"DROP CONSTRAINT {name}", f"ADD CONSTRAINT {name} {check}")
    ]
    columns = ", ".join(table.columns)
    values = columns.replace("txn_ts", "CAST(txn_ts AS TIMESTAMP)")
    # Deduplicate with DISTINCT: a task retried after its commit stages its rows twice.
    return [
        *alter_statements,
        f"INSERT INTO {target} ({columns}) SELECT DISTINCT {values} FROM {staging}",
    ]


@contextmanager
def _staging_table(database: Database, table: Table, rows: DataFrame) -> Iterator[str]:
    """Write `rows` to a new unconstrained staging table, yield its name, and drop it on exit."""
    staging = database.qualified(f"staged_{table.name}_{uuid4().hex[:12]}")
    columns_ddl = ", ".join(f"{f.name} {_TRANSFER_TYPES[f.type]}" for f in table.fields)
    timestamp_columns = [f.name for f in table.fields if f.type == schema.TIMESTAMP]
    database.execute([f"CREATE TABLE {staging} ({columns_ddl})"])
    try:
        writer = rows.withColumns(
            {name: F.col(name).cast("string") for name in timestamp_columns}
        ).write
        writer.options(numPartitions=database.connections, batchsize=10_000)
        writer.jdbc(database.url, staging, "append", dict(database.properties))
        yield staging
    finally:
        database.execute([f"DROP TABLE {staging}"])


def publish(database: Database, tables: Tables, rules: ColumnRules) -> DataFrame:
    """Atomically replace the contents of the three database tables and return their row counts.

    Spark tasks cannot share a transaction, so they write to staging tables in parallel. A single
    database transaction then clears and reloads the target tables, parents first. Duplicate keys
    are rejected up front because the database cannot distinguish them from a retried task's rows.
    """
    for table, df in tables.items():
        if duplicate := df.groupBy(table.key).count().filter("count > 1").first():
            raise ValueError(
                f"{table.name} breaks its key constraint: {duplicate[0]!r} repeats"
            )
    create_tables(database, rules)
    with ExitStack() as stack:
        statements = _build_clear_statements(database)
        for table in STORED_TABLES:
            staging = stack.enter_context(
                _staging_table(database, table, tables[table])
            )
            statements += _build_reload_statements(database, table, staging, rules)
        database.execute(statements)
    return row_counts(database)


def row_counts(database: Database) -> DataFrame:
    """Return `table_name` and `row_count` for the three tables, computed in the database."""
    count_queries = [
        f"SELECT CAST({_quote_literal(table.name)} AS VARCHAR(32)) AS table_name, "
        f"CAST(COUNT(*) AS BIGINT) AS row_count FROM {database.qualified(table.name)}"
        for table in STORED_TABLES
    ]
    return database.read(" UNION ALL ".join(count_queries)).toDF(
        "table_name", "row_count"
    )


def _view_query(database: Database, view: str) -> str:
    columns = [
        "CAST(txn_ts AS VARCHAR(32)) AS txn_ts_text" if name == "txn_ts" else name
        for name in (*JOINED_COLUMNS, "is_fraud")
    ]
    return f"SELECT {', '.join(columns)} FROM {database.qualified(view)}"


def _with_features(jdbc_df: DataFrame) -> DataFrame:
    """Derive the features in Spark to keep them consistent and reduce network transfer."""
    joined_df = jdbc_df.toDF(*JOINED_COLUMNS, "is_fraud")
    return add_features(
        joined_df.withColumn("txn_ts", F.col("txn_ts").cast(schema.TIMESTAMP))
    )


def _build_partition_predicates(database: Database) -> list[str] | None:
    """Build predicates that split the view into one partition per connection.

    The key is unique, so partitions are balanced regardless of time, vehicle or merchant skew.
    The bounds come from the transactions' primary key index, without a join.
    """
    txns_table = database.qualified(TXNS.name)
    (row_count,) = database.read(
        f"SELECT COUNT(*) AS row_count FROM {txns_table}"
    ).first()
    row_number_query = (
        "SELECT txn_id, ROW_NUMBER() OVER () AS place "
        f"FROM (SELECT txn_id FROM {txns_table} ORDER BY txn_id) sorted"
    )
    stride = row_count // database.connections + 1
    bounds_df = database.read(
        f"SELECT place, txn_id FROM ({row_number_query}) n WHERE MOD(place, {stride}) = 0"
    )
    bounds = [_quote_literal(txn_id) for _, txn_id in sorted(bounds_df.collect())]
    if not bounds:
        return None
    range_predicates = [
        f"txn_id > {low} AND txn_id <= {high}" for low, high in pairwise(bounds)
    ]
    return [f"txn_id <= {bounds[0]}", *range_predicates, f"txn_id > {bounds[-1]}"]


def read_view(database: Database, view: str = VIEW_NAME) -> DataFrame:
    """Read the full enriched view in parallel for training."""
    jdbc_df = database.read(
        _view_query(database, view), _build_partition_predicates(database)
    )
    return _with_features(jdbc_df).select(*VIEW_COLUMNS)


def read_latest(
    database: Database, request: Request, view: str = VIEW_NAME
) -> DataFrame:
    """Read the latest rows for a dashboard request, pushing down the filter, sort and limit."""
    if request.limit is None:
        return request.matching(read_view(database, view)).select(*DISPLAY_COLUMNS)
    # Also compare lengths, because Derby ignores trailing spaces in string comparisons.
    literals = {
        column: _quote_literal(value) for column, value in request.filters.items()
    }
    conditions = [
        f"{c} = {value} AND LENGTH({c}) = LENGTH({value})"
        for c, value in literals.items()
    ]
    where_clause = f"WHERE {' AND '.join(conditions)}" if conditions else ""
    tiebreaker = 'txn_id COLLATE "C"' if database.is_postgres else "txn_id"
    top_n_clause = f"ORDER BY txn_ts DESC, {tiebreaker} DESC FETCH FIRST {request.limit:d} ROWS ONLY"
    jdbc_df = database.read(
        f"{_view_query(database, view)} {where_clause} {top_n_clause}"
    )
    return _with_features(jdbc_df).select(*DISPLAY_COLUMNS)
