"""JDBC access to the target table in a relational database."""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import astuple, dataclass, field
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright import storage
from pagewright.schemas import DEFAULT_WORKERS, FLAT_COLUMNS, FLAT_ROW_SCHEMA
from pagewright.session import is_local_mode

DATABASE_URL_CONF = "spark.pagewright.database.url"
DEFAULT_TABLE = "wiki_pages"
DEFAULT_BATCH_ROWS = 500
DEFAULT_TRANSACTION_ROWS = 5_000

# By default, reads use one connection per core, up to this limit.
_MAX_READERS = 16

# DDL for the target table.
_CREATE_TABLE_SQL = """
    CREATE TABLE {table} (
        page_id INTEGER PRIMARY KEY,
        revision_id INTEGER,
        parent_id INTEGER,
        ts TIMESTAMP,
        sha1 {text},
        is_redirect BOOLEAN NOT NULL,
        revision_text {text},
        title {text}
    )
"""

_DERBY_URL_PREFIX = "jdbc:derby:"
_JDBC_DRIVERS = {
    _DERBY_URL_PREFIX: "org.apache.derby.iapi.jdbc.AutoloadedDriver",
    "jdbc:postgresql:": "org.postgresql.Driver",
}


@dataclass(frozen=True)
class LoadSettings:
    """Parallelism, batching and retry settings for a database load.

    Each of the ``workers`` uses one connection, sends batches of ``batch_rows`` and commits after
    at most ``transaction_rows``. The load aborts once a transaction has failed ``attempts`` times.
    """

    workers: int = DEFAULT_WORKERS
    batch_rows: int = DEFAULT_BATCH_ROWS
    transaction_rows: int = DEFAULT_TRANSACTION_ROWS
    attempts: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"Load settings must be positive: {self}")


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties. Both are excluded from ``repr``."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def at(cls, spark: SparkSession, url: str) -> "Database":
        """Create an instance from a JDBC URL or ``postgres://user:password@host/database``."""
        if url.startswith("jdbc:"):
            return cls(spark, url)
        parts = urlsplit(url)
        if parts.scheme not in ("postgres", "postgresql"):
            raise ValueError(
                "A database address starts with jdbc:, postgres:// or postgresql://"
            )
        host = parts.netloc.rpartition("@")[2]
        credentials = {"user": parts.username, "password": parts.password}
        return cls(
            spark,
            f"jdbc:postgresql://{host}{parts.path}"
            + (f"?{parts.query}" if parts.query else ""),
            {name: unquote(value) for name, value in credentials.items() if value},
        )

    @property
    def host(self) -> str | None:
        """The hostname in the URL, if any."""
        return urlsplit(self.url.removeprefix("jdbc:").partition(";")[0]).hostname

    def read_by_page_id(
        self, relation: str, bounds: tuple[int, int], workers: int
    ) -> DataFrame:
        """Read a table or subquery in parallel, range-partitioned by ``page_id``."""
        options = {"preferTimestampNTZ": "true", "fetchsize": str(DEFAULT_BATCH_ROWS)}
        options |= self.properties
        return self.spark.read.jdbc(
            self.url, relation, "page_id", *bounds, workers, None, options
        )

    @contextmanager
    def _transaction(self) -> Iterator:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        # DriverManager cannot see jars from --jars or --packages, so use the context class loader.
        drivers = [
            name
            for prefix, name in _JDBC_DRIVERS.items()
            if self.url.startswith(prefix)
        ]
        if drivers:
            loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
            connection = (
                loader.loadClass(drivers[0]).newInstance().connect(self.url, properties)
            )
        else:
            connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        connection.setAutoCommit(False)
        try:
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def execute(self, *statements: str) -> None:
        """Execute statements that return no rows in a single transaction."""
        with self._transaction() as statement:
            for sql in statements:
                statement.execute(sql)

    def integer(self, query: str) -> int | None:
        """Run a scalar query and return its integer result, or None if it is null."""
        with self._transaction() as statement:
            result = statement.executeQuery(query)
            result.next()
            return result.getObject(1)


@dataclass(frozen=True)
class PageTable:
    """A table of flat rows whose primary key is ``page_id``."""

    database: Database
    name: str = DEFAULT_TABLE

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", self.name):
            raise ValueError(f"Not a plain table name: {self.name!r}")

    def create(self) -> "PageTable":
        """Create the empty table. Fails if it already exists."""
        text_type = (
            "CLOB" if self.database.url.startswith(_DERBY_URL_PREFIX) else "TEXT"
        )
        self.database.execute(_CREATE_TABLE_SQL.format(table=self.name, text=text_type))
        return self

    def id_range(self) -> tuple[int, int] | None:
        """Return the min and max page id, or None if the table is empty. Fails if it is missing."""
        min_id = self.database.integer(f"SELECT MIN(page_id) FROM {self.name}")
        if min_id is None:
            return None
        return min_id, self.database.integer(f"SELECT MAX(page_id) FROM {self.name}")

    def read(self, workers: int | None = None) -> DataFrame:
        """Read all rows in parallel, range-partitioned by primary key."""
        workers = workers or min(
            self.database.spark.sparkContext.defaultParallelism, _MAX_READERS
        )
        df = self.database.read_by_page_id(
            self.name, self.id_range() or (0, 0), workers
        )
        return df.select(
            *(F.col(f.name).cast(f.dataType).alias(f.name) for f in FLAT_ROW_SCHEMA)
        )

    def present(self, df: DataFrame, workers: int = DEFAULT_WORKERS) -> DataFrame:
        """Return a materialized snapshot of the page ids in ``df`` that exist in the table.

        The database looks them up by primary key, so the cost does not grow with the table.
        """
        database = self.database
        bounds = self.id_range()
        ids_df = df.select("page_id")
        if bounds is None:
            return ids_df.limit(0)
        key_table = f"page_ids_{uuid.uuid4().hex[:12]}"
        database.execute(f"CREATE TABLE {key_table} (page_id INTEGER)")
        try:
            ids_df = (
                ids_df.where(F.col("page_id").between(*bounds))
                .distinct()
                .repartition(workers)
            )
            ids_df.write.jdbc(
                database.url, key_table, "append", dict(database.properties)
            )
            query = f"SELECT k.page_id FROM {key_table} k JOIN {self.name} t ON k.page_id = t.page_id"
            matched_df = database.read_by_page_id(f"({query}) j", bounds, workers)
            return storage.materialize(
                matched_df.selectExpr("bigint(page_id) AS page_id").distinct()
            )
        finally:
            database.execute(f"DROP TABLE {key_table}")

    def insert(self, df: DataFrame, batch_rows: int = DEFAULT_BATCH_ROWS) -> None:
        """Insert a bounded number of rows in one transaction, without passing them to Python."""
        properties = {"batchsize": str(batch_rows), **self.database.properties}
        writer = df.select(*FLAT_COLUMNS).coalesce(1).write
        writer.jdbc(self.database.url, self.name, "append", properties)

    def exchange(
        self, deletes: "PageTable", inserts: "PageTable", min_id: int, max_id: int
    ) -> None:
        """Apply ``deletes``, then ``inserts``, for page ids in ``[min_id, max_id]``.

        Runs in a single transaction. Calls for disjoint ranges may run concurrently.
        """
        in_range = f"WHERE page_id BETWEEN {min_id} AND {max_id}"
        columns = ", ".join(FLAT_COLUMNS)
        # Derby scans block on rows outside their range, so lock the table to serialize the ranges.
        is_derby = self.database.url.startswith(_DERBY_URL_PREFIX)
        self.database.execute(
            *([f"LOCK TABLE {self.name} IN EXCLUSIVE MODE"] if is_derby else []),
            f"DELETE FROM {self.name} {in_range}"
            f" AND page_id IN (SELECT page_id FROM {deletes.name} {in_range})",
            f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {inserts.name} {in_range}",
        )


def embedded_database(spark: SparkSession) -> Database:
    """Return an in-memory Derby database that opens no port and is private to this process."""
    if not is_local_mode(spark):
        raise RuntimeError(
            "An in-memory Derby database is private to one process, so executors cannot reach it."
            f" Set {DATABASE_URL_CONF} to the address of a shared database."
        )
    # Derby would otherwise leave a log file in the working directory.
    system_props = spark._jvm.java.lang.System.getProperties()
    system_props.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    # Large transactions escalate to a table lock, so other workers must wait without timing out.
    system_props.putIfAbsent("derby.locks.waitTimeout", "-1")
    url = f"{_DERBY_URL_PREFIX}memory:pagewright"
    Database(spark, f"{url};create=true").execute()
    return Database(spark, url)


def session_database(spark: SparkSession) -> Database:
    """Return the database configured for the session, falling back to an embedded one."""
    url = spark.conf.get(DATABASE_URL_CONF, None)
    return Database.at(spark, url) if url else embedded_database(spark)


@contextmanager
def temporary_table(database: Database) -> Iterator[PageTable]:
    """Create an empty page table with a unique name and drop it on exit."""
    table = PageTable(database, f"{DEFAULT_TABLE}_{uuid.uuid4().hex[:12]}").create()
    try:
        yield table
    finally:
        database.execute(f"DROP TABLE {table.name}")
