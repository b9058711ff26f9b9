"""One input batch delivered to several labelled outputs while reading the input once."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fan_out(batch: DataFrame, outputs: Mapping[str, Callable[[DataFrame], None]]) -> None:
    """Persist ``batch``, hand each output the rows with its ``label``, then release."""
    cached = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for label, write in outputs.items():
            write(cached.withColumn("label", F.lit(label)))
    finally:
        cached.unpersist()
