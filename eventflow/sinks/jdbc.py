"""SQL tables over JDBC: creation, parallel appends and idempotent upserts.

Spark's JDBC writer inserts rows from the executors; it has no upsert.  An
upsert here is two steps: the batch is written in parallel into a staging
table (emptied first, so a retried batch starts clean), then one set-based
statement merges staging into the target inside the database.  Because the
merge assigns values instead of adding to them, replaying a batch leaves the
target unchanged; that makes a restarted stream safe.

Statements other than inserts (DDL, DELETE, MERGE) run through a JDBC
connection opened on the Spark driver; no rows pass through it.

Dialects: ``derby`` (embedded, used for local runs and tests; an embedded
database is reachable only from the JVM that opened it, so it suits local
mode only) and ``mysql`` (``INSERT ... ON DUPLICATE KEY UPDATE``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The unique column that rows are matched on.
KEY = "key_hash"

# SQL column types per Spark type, per dialect.
_TYPES = {
    "derby": {
        T.StringType: "VARCHAR(32672)",
        T.IntegerType: "INTEGER",
        T.LongType: "BIGINT",
        T.DoubleType: "DOUBLE",
        T.TimestampType: "TIMESTAMP",
        T.DateType: "DATE",
    },
    "mysql": {
        T.StringType: "LONGTEXT CHARACTER SET utf8mb4 COLLATE utf8mb4_bin",
        T.IntegerType: "INT",
        T.LongType: "BIGINT",
        T.DoubleType: "DOUBLE",
        T.TimestampType: "DATETIME(6)",
        T.DateType: "DATE",
    },
}
_DRIVERS = {"derby": "org.apache.derby.iapi.jdbc.AutoloadedDriver", "mysql": "com.mysql.cj.jdbc.Driver"}


@dataclass
class Database:
    """Where a SQL table lives: JDBC URL, dialect and connection properties."""

    url: str
    dialect: str = "derby"
    properties: dict = field(default_factory=dict)

    def props(self) -> dict:
        out = {"driver": _DRIVERS[self.dialect]}
        out.update(self.properties)
        return out


def derby_database(path: str) -> Database:
    """An embedded Derby database stored in folder ``path`` (created on first use)."""
    return Database(url=f"jdbc:derby:{path};create=true", dialect="derby")


def _derby_log_beside(jvm, url: str) -> None:
    """Have embedded Derby write its log next to the database, not into the
    working directory (only before Derby first starts in this JVM)."""
    system = jvm.java.lang.System
    if system.getProperty("derby.stream.error.file") is None:
        folder = url[len("jdbc:derby:"):].split(";")[0].rsplit("/", 1)[0]
        system.setProperty("derby.stream.error.file", f"{folder}/derby.log")


def execute(spark: SparkSession, db: Database, statements: Sequence[str], look: Callable | None = None) -> None:
    """Run SQL statements in one transaction on a connection opened by the Spark driver.

    ``look`` is called with the connection's metadata."""
    jvm = spark.sparkContext._jvm
    if db.dialect == "derby":
        _derby_log_beside(jvm, db.url)
    props = jvm.java.util.Properties()
    for key, value in db.props().items():
        if key != "driver":
            props.setProperty(key, str(value))
    jvm.java.lang.Class.forName(db.props()["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(db.url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        if look:
            look(conn.getMetaData())
        conn.commit()
    except Exception:
        if not conn.isClosed():
            conn.rollback()
        raise
    finally:
        if not conn.isClosed():
            conn.close()


def column_type(dialect: str, data_type: T.DataType) -> str:
    return _TYPES[dialect][type(data_type)]


def create_table_sql(
    dialect: str, table: str, schema: T.StructType, unique: bool = True, identity: str | None = None, identity_start: int = 1
) -> str:
    """``CREATE TABLE`` for ``schema`` and the row key ``KEY``; ``identity`` names a generated id column."""
    cols = [f"{KEY} CHAR(64) NOT NULL"]
    for f in schema.fields:
        sql_type = column_type(dialect, f.dataType)
        if f.name == identity:
            if dialect == "derby":
                sql_type += f" NOT NULL GENERATED BY DEFAULT AS IDENTITY (START WITH {identity_start})"
            else:
                sql_type += " NOT NULL AUTO_INCREMENT"
        cols.append(f"{f.name} {sql_type}")
    if unique:
        cols.append(f"PRIMARY KEY ({KEY})")
    if identity and dialect == "mysql":
        cols.append(f"UNIQUE ({identity})")
    return f"CREATE TABLE {table} ({', '.join(cols)})"


def table_exists(spark: SparkSession, db: Database, table: str) -> bool:
    found: list[bool] = []
    execute(spark, db, [], lambda meta: found.append(any(
        meta.getTables(None, None, name, None).next() for name in (table, table.upper())
    )))
    return found[0]


def create_missing(spark: SparkSession, db: Database, tables: dict[str, Sequence[str]]) -> None:
    """Run the statements of each table that does not exist yet."""
    for table, statements in tables.items():
        if not table_exists(spark, db, table):
            execute(spark, db, statements)


def with_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``KEY``, a SHA-256 of the key columns: short, of fixed length, and exact about case and blanks."""
    return df.withColumn(KEY, F.sha2(F.to_json(F.struct(*keys), {"ignoreNullFields": "false"}), 256))


def append(df: DataFrame, db: Database, table: str, writers: int = 4, batch_size: int = 1000) -> None:
    """Insert the rows of ``df`` into an existing table with ``writers`` parallel connections."""
    (
        df.repartition(writers)
        .write.mode("append")
        .option("numPartitions", writers)
        .option("batchsize", batch_size)
        .jdbc(db.url, table, properties=db.props())
    )


def read(spark: SparkSession, db: Database, table: str, split_by: str | None = None, readers: int = 8) -> DataFrame:
    """The rows of ``table``, read by ``readers`` tasks over ranges of the number or date column ``split_by``."""
    if not split_by:
        return spark.read.jdbc(db.url, table, properties=db.props())
    bounds = f"(SELECT MIN({split_by}) AS low, MAX({split_by}) AS high FROM {table}) b"
    low, high = spark.read.jdbc(db.url, bounds, properties=db.props()).first()
    if low is None or low == high:
        return spark.read.jdbc(db.url, table, properties=db.props())
    split = {"partitionColumn": split_by, "lowerBound": str(low), "upperBound": str(high), "numPartitions": str(readers)}
    return spark.read.format("jdbc").options(url=db.url, dbtable=table, **db.props(), **split).load()


def merge_sql(
    dialect: str, table: str, staging: str, keys: Sequence[str], values: Sequence[str],
    created: str | None = None, updated: str | None = None,
) -> list[str]:
    """Statements, run in one transaction, that upsert ``staging`` into ``table`` on ``KEY``.

    Matched rows take the staged ``values`` (replacing, never adding) and,
    if given, a fresh ``updated`` time, which is never before ``created``; new
    keys are inserted with ``created`` and ``updated`` set to now.  Other target
    columns, such as a generated id or the creation time, are kept.

    Derby gets an ``UPDATE ... WHERE EXISTS`` followed by an ``INSERT ...
    WHERE NOT EXISTS`` (its ``MERGE`` fails once the affected rows spill to
    disk); MySQL gets ``INSERT ... ON DUPLICATE KEY UPDATE``.
    """
    insert_cols = [KEY, *keys, *values]
    stamp_cols = [c for c in (created, updated) if c]
    if dialect == "derby":
        match = f"t.{KEY} = s.{KEY}"
        # MAX and DISTINCT tolerate a row staged twice by a retried writer task.
        sets = [f"{c} = (SELECT MAX(s.{c}) FROM {staging} s WHERE {match})" for c in values]
        if updated:
            now = "CURRENT_TIMESTAMP"
            sets.append(f"{updated} = " + (f"CASE WHEN {created} > {now} THEN {created} ELSE {now} END" if created else now))
        update = f"UPDATE {table} t SET {', '.join(sets)} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {match})"
        select = ", ".join([f"s.{c}" for c in insert_cols] + ["CURRENT_TIMESTAMP"] * len(stamp_cols))
        insert = (
            f"INSERT INTO {table} ({', '.join(insert_cols + stamp_cols)}) "
            f"SELECT DISTINCT {select} FROM {staging} s WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {match})"
        )
        return [update, insert]
    if dialect == "mysql":
        now = f"GREATEST(NOW(6), {created})" if created else "NOW(6)"
        sets = [f"{c} = VALUES({c})" for c in values] + ([f"{updated} = {now}"] if updated else [])
        select = ", ".join([f"s.{c}" for c in insert_cols] + ["NOW(6)"] * len(stamp_cols))
        return [
            f"INSERT INTO {table} ({', '.join(insert_cols + stamp_cols)}) "
            f"SELECT {select} FROM {staging} s "
            f"ON DUPLICATE KEY UPDATE {', '.join(sets)}"
        ]
    raise ValueError(f"unknown dialect {dialect!r}")


@dataclass
class Upsert:
    """A target table, its staging table and how rows are matched."""

    db: Database
    table: str
    staging: str
    keys: Sequence[str]
    values: Sequence[str]
    created: str | None = None
    updated: str | None = None
    writers: int = 4
    execute: Callable[[SparkSession, Database, Sequence[str]], None] = execute

    def statements(self) -> list[str]:
        return merge_sql(
            self.db.dialect, self.table, self.staging, self.keys, self.values,
            self.created, self.updated,
        )

    def stage(self, spark: SparkSession, batch: DataFrame) -> None:
        """Replace the staging table's contents with ``batch``."""
        self.execute(spark, self.db, [f"DELETE FROM {self.staging}"])
        append(with_key(batch, self.keys).select(KEY, *self.keys, *self.values), self.db, self.staging, self.writers)

    def merge(self, spark: SparkSession) -> None:
        """Merge the staged rows into the target in one statement."""
        self.execute(spark, self.db, self.statements())

    def apply(self, spark: SparkSession, batch: DataFrame) -> None:
        self.stage(spark, batch)
        self.merge(spark)
