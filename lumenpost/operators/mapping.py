"""Declared column mappings: select, rename and cast landed text by a list.

A mapping row is ``(table_name, position, src_col, src_type, dst_col, dst_type)``.
``src_type`` documents the source and is not trusted: every landed value is
text and is decoded from that text to ``dst_type``.  A value that does not
decode becomes null; the row is never dropped and the job never fails on it.

The mapping list is configuration, a few rows per table, so it is read to the
driver once and turned into one ``select``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenpost.functions.text import decode_column, decode_fails


@dataclass(frozen=True)
class Mapping:
    position: int
    src_col: str
    src_type: str
    dst_col: str
    dst_type: str


def load_mappings(mappings: DataFrame, table: str) -> list[Mapping]:
    rows = (
        mappings.where(F.col("table_name") == table)
        .select("position", "src_col", "src_type", "dst_col", "dst_type")
        .distinct()
        .orderBy("position")
        .collect()
    )
    return [Mapping(r.position, r.src_col, r.src_type, r.dst_col, r.dst_type) for r in rows]


def apply_mapping(df: DataFrame, mappings: list[Mapping]) -> DataFrame:
    """One ``select`` of ``decode(src) AS dst`` in position order.

    Text columns are decoded by the landed-text rules.  A column that already
    has a type (a reader inferred it) is cast from that type instead: the
    declared source type is documentation, the actual type decides.
    """
    types = {f.name: f.dataType for f in df.schema.fields}

    def convert(m: Mapping):
        src = F.col(m.src_col)
        if isinstance(types.get(m.src_col), T.StringType):
            return decode_column(m.dst_col, m.dst_type, src)
        return src.try_cast(m.dst_type)

    return df.select(*[convert(m).alias(m.dst_col) for m in mappings])


def cast_failures(df: DataFrame, mappings: list[Mapping]) -> DataFrame:
    """Per mapped column: ``non_null_in`` text values and how many ``failed`` to decode.

    One pass over the table; each column contributes two conditional counts.
    """
    aggs = []
    for m in mappings:
        src = F.col(m.src_col)
        aggs.append(F.count(src).alias(f"n{m.position}"))
        aggs.append(F.count_if(decode_fails(m.dst_col, m.dst_type, src)).alias(f"f{m.position}"))
    totals = df.agg(*aggs)
    stacked = ", ".join(
        f"'{m.dst_col}', '{m.dst_type}', n{m.position}, f{m.position}" for m in mappings
    )
    return totals.selectExpr(
        f"stack({len(mappings)}, {stacked}) as (dst_col, dst_type, non_null_in, failed)"
    )


def failing_values(df: DataFrame, mappings: list[Mapping], table: str) -> DataFrame:
    """Every (column, value) that fails to decode, with its number of rows."""
    failures = F.array(*[
        F.when(decode_fails(m.dst_col, m.dst_type, F.col(m.src_col)),
               F.struct(F.lit(m.dst_col).alias("column"), F.col(m.src_col).alias("value")))
        for m in mappings
    ])
    return (
        df.select(F.explode(F.filter(failures, lambda s: s.isNotNull())).alias("f"))
        .groupBy(F.lit(table).alias("table_name"), F.col("f.column").alias("column"), F.col("f.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
