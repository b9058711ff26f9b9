"""Key-value hashes (``HSET hash field value``) and search-index documents, written from
the executors with one client per partition.

Clients are made by a factory that runs on the executor, so nothing but the factory is
shipped from the driver. The hash write reduces the batch to the last value per field and
keeps each value's place in the arrival order in a second hash, so that only later values
replace it; index documents append unless an ID column is given.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def redis_client_factory(host: str = "localhost", port: int = 6379, **kwargs) -> Callable[[], object]:
    def make():
        import redis  # only on clusters that have the client

        return redis.Redis(host=host, port=port, **kwargs)

    return make


def write_hash(
    df: DataFrame,
    hash_name: str,
    field: str,
    value: str,
    order: Column,
    client_factory: Callable[[], object],
    batch: int = 500,
) -> None:
    """Set ``hash_name[field] = value`` for the last row per field in ``order``, unless a later
    row was written before.

    ``order`` is text that sorts in arrival order (:func:`sluice.sources.topics.arrival_text`),
    kept in the hash ``<hash_name>:arrived``. One query at a time may write a hash: the order
    is read first and written with the values."""
    rows = df.withColumn("_order", order)
    latest = rows.groupBy(field).agg(F.max_by(F.struct(F.col(value).alias("value"), "_order"), "_order").alias("_v"))
    places = f"{hash_name}:arrived"

    def send(rows: Iterable) -> None:
        client = client_factory()
        for part in batched(rows, batch):
            held = client.hmget(places, [r[0] for r in part])
            pipe = client.pipeline()
            for (name, new, at), old in zip(part, held, strict=True):
                if old is None or at > (old.decode() if isinstance(old, bytes) else old):
                    pipe.hset(hash_name, name, new)
                    pipe.hset(places, name, at)
            pipe.execute()
        if hasattr(client, "close"):
            client.close()

    latest.select(field, "_v.value", "_v._order").foreachPartition(send)


class RefusedDocuments(Exception):
    """The index keeps refusing documents, and there is no quarantine for them."""


def index_documents(
    df: DataFrame, index: str, fields: Sequence[str], client_factory: Callable[[], object], doc_type: str | None = None, id_col: str | None = None,
    batch: int = 500, attempts: int = 5, pause_s: float = 1.0, quarantine: Callable[[DataFrame], None] | None = None,
) -> None:
    """Bulk-index one all-string document per row. Without ``id_col`` documents append.

    The client's ``bulk(operations=...)`` answers for each document. Refused ones are sent again,
    with a pause that doubles each time. What is still refused after ``attempts`` goes to
    ``quarantine`` as (document, reason) rows, which it must write once; without a quarantine the
    job fails, so that no document is lost unseen."""
    cols = [F.col(c).cast("string").alias(c) for c in fields]
    if id_col:
        cols.append(F.col(id_col).cast("string").alias("_id"))

    def operations(row: dict) -> list[dict]:
        target = {"_index": index} | ({"_type": doc_type} if doc_type else {}) | ({"_id": row["_id"]} if id_col else {})
        return [{"index": target}, {k: row[k] for k in fields}]

    def refused(client, rows: list[dict]) -> list[tuple[dict, str]]:
        for attempt in range(attempts):
            if attempt:
                time.sleep(pause_s * 2 ** (attempt - 1))
            items = client.bulk(operations=[o for r in rows for o in operations(r)])["items"]
            answers = [next(iter(item.values())) for item in items]
            left = [(r, json.dumps(a["error"])) for r, a in zip(rows, answers, strict=True) if a.get("error")]
            if not left:
                return []
            rows = [r for r, _ in left]
        return left

    def send(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        client = client_factory()
        for b in batches:
            for part in batched(b.to_pylist(), batch):
                left = refused(client, list(part))
                if left and quarantine is None:
                    raise RefusedDocuments(f"{len(left)} documents, the first: {left[0][1]}")
                texts = [json.dumps(r, ensure_ascii=False) for r, _ in left], [reason for _, reason in left]
                yield pa.RecordBatch.from_arrays([pa.array(t, pa.string()) for t in texts], ["document", "reason"])

    answers = df.select(*cols).mapInArrow(send, "document string, reason string")
    if quarantine is None:
        answers.foreach(lambda row: None)
    else:
        quarantine(answers)
