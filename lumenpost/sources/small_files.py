"""Writing thousands of small CSV files to a mounted folder.

Spark's own writer goes through Hadoop, which starts a process for the
permissions of each file and folder that it makes on a mounted file system.
That takes many times as long as writing a small file, so here the tasks write
with Python's file functions.  The text is the same.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenpost.session import local_path
from lumenpost.sources.landed import TEXT_OPTIONS


def write_small_files(rows: DataFrame, folder: str) -> DataFrame:
    """Write headered CSV to ``<folder>/<file>`` for each value of the column ``file``.

    All rows of a file must be in one partition.  The files are written when the
    result is read: a row ``file, rows`` for each.  A file appears whole, and a
    task that runs again replaces what it wrote.
    """
    columns = [c for c in rows.columns if c != "file"]
    lines = rows.select("file", F.to_csv(F.struct(*columns), TEXT_OPTIONS).alias("line"))
    return lines.sortWithinPartitions("file").mapInArrow(
        _file_writer(local_path(folder), ",".join(columns)), "file string, rows bigint")


def _file_writer(folder: str, header: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (pair for batch in batches for pair in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        written = {"file": [], "rows": []}
        for name, group in groupby(lines, key=lambda pair: pair[0]):
            path, rows = f"{folder}/{name}", 0
            os.makedirs(os.path.dirname(path), exist_ok=True)
            unfinished = f"{os.path.dirname(path)}/.{uuid.uuid4().hex}"
            with open(unfinished, "w", encoding="utf-8", newline="") as file:
                file.write(f"{header}\n")
                for rows, (_, text) in enumerate(group, start=1):
                    file.write(f"{text}\n")
            os.replace(unfinished, path)
            written["file"].append(name)
            written["rows"].append(rows)
        # Handing over a batch takes longer than writing a small file, so a task hands over one for all its files.
        yield pa.record_batch(written, pa.schema([("file", pa.string()), ("rows", pa.int64())]))

    return write
