"""SQL tables over JDBC: keyed upsert (last arrival wins) and plain append.

The upsert reduces a batch to one row per key first (``max_by`` on the arrival order, a
partial aggregate), bulk-writes those rows to a staging table from the executors, and then
runs one set-based statement in the database: standard ``MERGE`` or MySQL's
``INSERT ... ON DUPLICATE KEY UPDATE``. The target keeps each row's place in the arrival
order in a text column of its own, and only a later row replaces it: neither a repeated
batch nor an old message in a new batch can bring an older value back.

A stream appends each micro-batch exactly once: the executors write its rows to a staging
table, and one transaction both copies them and notes the batch in a ledger. A batch that
comes again finds itself in the ledger; one whose transaction failed left nothing behind.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, values: Sequence[str], order: Column) -> DataFrame:
    packed = F.struct(*[F.col(v).alias(v) for v in values])
    return df.groupBy(key).agg(F.max_by(packed, order).alias("_v")).select(key, *[F.col("_v").getField(v).alias(v) for v in values])


def merge_statement(table: str, staging: str, key: str, values: Sequence[str], version: str, dialect: str = "merge") -> str:
    """The set-based upsert from ``staging`` into ``table``. Spark creates the staging
    table with quoted column names, so those are quoted here; the target's are not. A row
    is updated only by one whose ``version`` is larger."""
    cols = [key, *values, version]
    if dialect == "mysql":
        q = [f"`{c}`" for c in cols]
        # assignments run from left to right, so the version comes last
        updates = ", ".join(f"{v} = IF(VALUES({version}) > {version}, VALUES({v}), {v})" for v in (*values, version))
        return f"INSERT INTO {table} ({', '.join(cols)}) SELECT {', '.join(q)} FROM {staging} ON DUPLICATE KEY UPDATE {updates}"

    def s_(c: str) -> str:
        return f's."{c}"'

    sets = ", ".join(f"{v} = {s_(v)}" for v in (*values, version))
    return (
        f"MERGE INTO {table} t USING {staging} s ON t.{key} = {s_(key)} "
        f"WHEN MATCHED AND {s_(version)} > t.{version} THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join(s_(c) for c in cols)})"
    )


@contextmanager
def _connected(spark: SparkSession, url: str, properties: Mapping[str, str] | None):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        yield conn
    finally:
        conn.close()


def _run(conn, statement: str, *values) -> int:
    prepared = conn.prepareStatement(statement)
    try:
        for i, v in enumerate(values, 1):
            prepared.setObject(i, v)
        return prepared.executeUpdate()
    finally:
        prepared.close()


def execute(df: DataFrame, url: str, statement: str, properties: Mapping[str, str] | None = None) -> None:
    """Run one SQL statement against the database through the JVM's JDBC driver. Only the
    statement text travels; the rows stay in the database."""
    with _connected(df.sparkSession, url, properties) as conn:
        _run(conn, statement)


def stage(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None, column_types: str | None = None, truncate: bool = False) -> None:
    """Write ``df`` from the executors as the whole content of ``table``, which only one job uses."""
    writer = df.write.format("jdbc").options(url=url, dbtable=table, truncate=truncate, **(properties or {})).mode("overwrite")
    (writer.option("createTableColumnTypes", column_types) if column_types else writer).save()


def query(spark: SparkSession, url: str, statement: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """The rows of a SQL query that the database runs, read by one task."""
    return spark.read.format("jdbc").options(url=url, dbtable=f"({statement}) q", **(properties or {})).load()


def upsert(
    df: DataFrame,
    url: str,
    table: str,
    key: str,
    values: Sequence[str],
    order: Column,
    properties: Mapping[str, str] | None = None,
    dialect: str = "merge",
    staging: str | None = None,
    column_types: str | None = None,
    version: str = "arrived",
) -> None:
    """Update-else-insert the last row per ``key`` of ``df`` into ``table``. ``order`` is text
    that sorts in arrival order (:func:`sluice.sources.topics.arrival_text`); the table needs
    a text column ``version`` that holds it."""
    staging = staging or f"{table}_staging"
    latest = latest_per_key(df.withColumn(version, order), key, [*values, version], F.col(version))
    stage(latest, url, staging, properties, column_types, truncate=True)
    execute(df, url, merge_statement(table, staging, key, values, version, dialect), properties)


def append(df: DataFrame, url: str, table: str, columns: Sequence[str], properties: Mapping[str, str] | None = None, batch_size: int = 1000, connections: int | None = None) -> None:
    """Append rows in the table's column order with batched inserts; ``connections`` caps
    the number of concurrent writers."""
    out = df.select(*columns)
    if connections:
        out = out.coalesce(connections)
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size).mode("append")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


#: Table with the last batch that each job delivered.
LEDGER = "delivered_batches"


def _last_delivered(conn, ledger: str, job: str) -> int:
    """The job's last batch, -1 before the first. Makes the ledger and the job's row if missing."""
    try:
        _run(conn, f"UPDATE {ledger} SET batch_id = batch_id WHERE 1 = 0")
    except Py4JJavaError:
        _run(conn, f"CREATE TABLE {ledger} (job VARCHAR(255) NOT NULL PRIMARY KEY, batch_id BIGINT NOT NULL)")
    query = conn.prepareStatement(f"SELECT batch_id FROM {ledger} WHERE job = ?")
    try:
        query.setString(1, job)
        found = query.executeQuery()
        if found.next():
            return found.getLong(1)
    finally:
        query.close()
    _run(conn, f"INSERT INTO {ledger} (job, batch_id) VALUES (?, -1)", job)
    return -1


def append_once(
    df: DataFrame, url: str, table: str, columns: Sequence[str], job: str, batch_id: int, properties: Mapping[str, str] | None = None,
    column_types: str | None = None, dialect: str = "standard", ledger: str = LEDGER, then: Sequence[str] = (),
) -> bool:
    """Append the rows of micro-batch ``batch_id`` of ``job``, in the table's column order; False
    when the table holds them already. Batches of one job must come in the order of their IDs,
    as a streaming query delivers them. A job that starts over with a new checkpoint needs a new
    name. ``<table>_staging`` is overwritten. The statements ``then`` run in the same transaction,
    after the rows are in."""
    spark = df.sparkSession
    with _connected(spark, url, properties) as conn:
        if _last_delivered(conn, ledger, job) >= batch_id:
            return False
    staging = f"{table}_staging"
    stage(df.select(*columns), url, staging, properties, column_types)
    quote = "`" if dialect == "mysql" else '"'
    staged = ", ".join(f"{quote}{c}{quote}" for c in columns)
    with _connected(spark, url, properties) as conn:
        conn.setAutoCommit(False)
        try:
            new = _run(conn, f"UPDATE {ledger} SET batch_id = ? WHERE job = ? AND batch_id < ?", batch_id, job, batch_id) == 1
            if new:
                _run(conn, f"INSERT INTO {table} ({', '.join(columns)}) SELECT {staged} FROM {staging}")
                for statement in then:
                    _run(conn, statement)
            conn.commit()
            return new
        except Py4JJavaError:
            conn.rollback()
            raise
