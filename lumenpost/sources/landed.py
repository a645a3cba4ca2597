"""Landed (L0) tables: read them and conform their text to typed schemas.

A landed table arrives either as headered CSV files under an L0 folder, or
as a table of the same all-text rows (for example a Parquet copy), where
``landed_file`` names the L0 file each row came from.  Both readers give the
same all-text frame; :func:`decode_landed` then types it with the column
decoders of :mod:`lumenpost.functions.text`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lumenpost.functions.text import decode_column
from lumenpost.schemas import LANDED_TABLES, TABLE_COLUMNS, TYPED, landed_text_schema
from lumenpost.session import list_in_few_tasks

# Options that make Spark's CSV reader and writer agree with the landed files:
# doubled quotes inside quoted fields, multi-line fields, values kept with
# their surrounding spaces, and an empty quoted field kept apart from null.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "sep": ",",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# For writing: an empty string as "", a null as an empty field.
TEXT_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""', "nullValue": ""}


# Text that marks null on read.  Empty unquoted fields are null already; a
# marker no file holds keeps a quoted empty field ("") as the empty string.
NO_NULL_TEXT = "\u0000\u0000null\u0000\u0000"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_landed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read the all-text rows of one landed table (``user``, ``user_account``, ...)."""
    return read_table(spark, root, LANDED_TABLES[table])


def read_landed_csv(spark: SparkSession, path: str | list[str], table: str,
                    with_file_column: bool = False) -> DataFrame:
    """Read headered landed CSV under ``path`` (any depth) as all-text columns.

    The schema is declared, and ``enforceSchema=false`` makes the reader check
    every file's header against it, so a file whose columns were reordered is
    an error instead of silently swapped values.  With ``with_file_column`` the
    files also carry a trailing ``landed_file`` column.
    """
    schema = landed_text_schema(table, with_file=with_file_column)
    return (
        list_in_few_tasks(spark).read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("recursiveFileLookup", "true")
        .option("mode", "FAILFAST")
        .option("nullValue", NO_NULL_TEXT)
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read headered CSV with column types inferred from the data.

    Inference costs an extra pass over the files and its result depends on the
    data (one ``NA`` turns a count column into text), so the curation jobs use
    declared schemas; this reader exists for exploring unfamiliar files.

    Spark infers the types from the rows as text.  Inferring them from
    multi-line files makes it unpack the list of a task's files anew for every
    file, which takes time with the square of their number.
    """
    reader = list_in_few_tasks(spark).read.options(**CSV_OPTIONS).option("recursiveFileLookup", "true")
    text = reader.csv(path)
    lines = text.select(F.to_csv(F.struct(*[text[f"`{c.replace('`', '``')}`"] for c in text.columns]), CSV_OPTIONS))
    inferred = spark.read.options(**CSV_OPTIONS | {"header": "false"}).option("inferSchema", "true").csv(
        lines.rdd.map(lambda row: row[0]))
    if not inferred.columns:  # files with nothing but headers
        return text
    types = zip(text.columns, inferred.schema, strict=True)
    return reader.schema(StructType([StructField(name, field.dataType) for name, field in types])).csv(path)


def decode_landed(landed: DataFrame, table: str, keep_file: bool = True) -> DataFrame:
    """Type every column of a landed table by its declared type.

    Decoding never fails a row: text that does not decode becomes null and the
    row is kept.  ``landed_file`` is carried through when present and asked for.
    """
    cols = [decode_column(name, TYPED[table][name]) for name in TABLE_COLUMNS[table]]
    if keep_file and "landed_file" in landed.columns:
        cols.append(F.col("landed_file"))
    return landed.select(*cols)
