"""Working off a backlog of stored fetches, one span of time a run.

Every span goes through the scheduled run: extract, land, curate, archive.  A
ledger in the working folder keeps one entry for each finished span, so a
stopped backlog goes on where it ended and a finished span is never repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenpost.plans.runs import daily_run
from lumenpost.session import new_work_dir, use_utc
from lumenpost.sources.files import FileSystem
from lumenpost.sources.landed import read_table

Span = tuple[dt.datetime, dt.datetime]
LEDGER = "start timestamp, end timestamp, captures bigint, rejected bigint, users bigint, accounts bigint, posts bigint"


def months_of(spark: SparkSession, root: str) -> list[Span]:
    """The calendar months in which something was fetched, in order."""
    start = F.date_trunc("month", "captured_at")
    months = read_table(spark, root, "profile_docs").select(start.alias("start")).distinct().orderBy("start").select(
        F.date_format("start", "yyyy-MM").alias("start"),
        F.date_format(F.add_months("start", 1), "yyyy-MM").alias("end"))
    return [(dt.datetime.strptime(r.start, "%Y-%m"), dt.datetime.strptime(r.end, "%Y-%m")) for r in months.collect()]


def _named(span: Span) -> str:
    return "-".join(at.strftime("%Y%m%dT%H%M%S") for at in span)


def _check_spans(spans: list[Span], finished: list[str]) -> None:
    """Spans that overlap would take the same fetches twice."""
    taken = sorted({*map(_named, spans), *finished})
    for earlier, later in zip(taken, taken[1:], strict=False):
        if later.split("-")[0] < earlier.split("-")[1]:
            raise ValueError(f"the spans {earlier} and {later} overlap")


def work_off(spark: SparkSession, root: str, work: str, spans: list[Span] | None = None) -> DataFrame:
    """Run every span that the ledger under ``work`` doesn't list yet; return the ledger's entries of ``spans``.

    A span holds its start and not its end, both in UTC; by default each month is one.
    Rows: ``start, end, captures, rejected, users, accounts, posts``.
    """
    use_utc(spark)
    fs, ledger = FileSystem(spark), f"{work}/ledger"
    spans = sorted(spans if spans is not None else months_of(spark, root))
    _check_spans(spans, [p.rsplit("/", 1)[1] for p in fs.list_entries(ledger)])
    for span in spans:
        name = _named(span)
        if fs.exists(f"{ledger}/{name}"):
            continue
        added = {r.table_name: r.rows for r in daily_run(spark, root, name, work, span=span).collect()}
        rejected = spark.read.parquet(f"{work}/quarantine/run={name}").count()
        start, end = (F.to_timestamp(F.lit(at.strftime("%Y-%m-%d %H:%M:%S"))) for at in span)
        counts = {"captures": added["user"] + rejected, "rejected": rejected, "users": added["user"],
                  "accounts": added["user_account"], "posts": added["account_post"]}
        entry = spark.range(1).select(start.alias("start"), end.alias("end"),
                                      *[F.lit(n).cast("long").alias(c) for c, n in counts.items()])
        entry.coalesce(1).write.mode("overwrite").parquet(f"{work}/_entry-{name}")
        fs.move(f"{work}/_entry-{name}", f"{ledger}/{name}")
    entries = [f"{ledger}/{_named(span)}" for span in spans]
    return spark.read.schema(LEDGER).parquet(*entries) if entries else spark.createDataFrame([], LEDGER)


def monthly_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Work off all stored fetches month by month."""
    done = work_off(spark, root, new_work_dir(spark, "backlog"))
    return done.select(F.to_date("start").alias("month"), "captures", "rejected", "users", "accounts", "posts")
