"""What the text operators share: reading documents, and the white space that parts words."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table under ``root``."""
    return spark.read.parquet(f"{root}/documents.parquet")


def or_empty(text: str = "text") -> Column:
    """A text column whose nulls count as empty texts."""
    return F.coalesce(F.col(text), F.lit(""))


def buckets(spark: SparkSession) -> int:
    """Hash buckets for grouped work: four per shuffle partition, so that a group stays small.

    The session's ``spark.sql.shuffle.partitions`` is the size that the user sets to the data.
    """
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def blocks(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of at most ``most`` bytes or items in ``column``; a longer value comes alone."""
    start = total = 0
    for i, value in enumerate(batch[column]):
        size = len(value.as_py() or ())
        if total and total + size > most:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if batch.num_rows:
        yield batch.slice(start)
