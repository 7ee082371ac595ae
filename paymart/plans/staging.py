"""Loading staging: write a business day's rows beside the table, audit them, then publish.

The raw table is read once for each load.  While its valid rows of the wanted
days are written to a working folder, the same pass counts what breaks a rule.
Only then are days refused, or published by one dynamic partition overwrite
from the typed copy, so a failed load leaves its table as it was.  A day without
lines is skipped and keeps what it had.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paymart.functions import parsing
from paymart.operators import batches
from paymart.operators import lines as L
from paymart.operators import rates as R
from paymart.schemas import STAGED_RATE_SCHEMA, STAGED_TRANSACTION_SCHEMA
from paymart.sources import scratch
from paymart.sources import store as S

log = logging.getLogger(__name__)


class LoadError(RuntimeError):
    """A load that was refused because its input breaks a rule; nothing was written."""


@dataclass(frozen=True)
class LoadResult:
    table_name: str
    business_date: dt.date
    rows: int
    outcome: str  # 'replaced' or 'unchanged'


@dataclass(frozen=True)
class Audit:
    """Rows of a range of days in a working folder, and what was seen while they were written."""

    rows: DataFrame          # the valid ones, typed as staged
    bad_times: int           # non-empty times in the whole table that are no real times: they fail every day
    days: frozenset          # days of the range that have rows
    bad_days: frozenset      # of those, the ones with invalid rows
    count: int               # rows in the range
    bad_count: int           # invalid ones among them

    def good_days(self) -> list[dt.date]:
        """The days that may be published."""
        return [] if self.bad_times else sorted(self.days - self.bad_days)


def _audited(rows: DataFrame, time_text: str, time: Column, valid: Column, typed: list[Column], first: dt.date,
             last: dt.date, name: str) -> Audit:
    """Writes the valid rows of [first, last] and counts the others in the same pass."""
    spark = rows.sparkSession
    flagged = rows.select(
        *typed, valid.alias("_valid"), time.cast("date").alias("_day"), (F.col(time_text).isNotNull() & time.isNull()).alias("_bad_time")
    )
    wanted = F.coalesce(F.col("_day").between(F.lit(first), F.lit(last)), F.lit(False))
    bad = wanted & ~F.coalesce("_valid", F.lit(False))
    seen = Observation(name)
    path = scratch.new_work_dir(spark, name)
    flagged.observe(
        seen, F.count_if("_bad_time").alias("bad_times"), F.count_if(wanted).alias("count"), F.count_if(bad).alias("bad_count"),
        # Sets of days, at most as many as the range has.
        F.collect_set(F.when(wanted, F.col("_day"))).alias("days"), F.collect_set(F.when(bad, F.col("_day"))).alias("bad_days"),
    ).where(wanted & ~bad).drop("_valid", "_day", "_bad_time").write.parquet(path)
    found = seen.get
    written = spark.read.schema(flagged.drop("_valid", "_day", "_bad_time").schema).parquet(path)
    return Audit(written, found["bad_times"], frozenset(found["days"]), frozenset(found["bad_days"]), found["count"], found["bad_count"])


def audit_quotes(raw_quotes: DataFrame, first: dt.date, last: dt.date) -> Audit:
    """The quote lines of [first, last], typed as the staging rates table stores them."""
    quotes = R.parsed_quotes(raw_quotes).withColumn("business_date", F.col("date_update").cast("date"))
    return _audited(quotes, "date_update_text", F.col("date_update"), F.col("is_valid"),
                    [F.col(f.name) for f in STAGED_RATE_SCHEMA.fields], first, last, "quotes-audit")


def audit_lines(raw_lines: DataFrame, first: dt.date, last: dt.date) -> Audit:
    """The batch lines of [first, last], typed as the staging transactions table stores them."""
    return _audited(L.batch_lines(raw_lines), "transaction_dt", parsing.parse_timestamp(F.col("transaction_dt")),
                    parsing.is_valid_line(), parsing.typed_line_columns(), first, last, "lines-audit")


def checksums(rows: DataFrame) -> DataFrame:
    """Per day: number of rows and two sums of their hashes, alike in any order.  Staged columns are never null."""
    columns = sorted(set(rows.columns) - {"business_date"})
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)"))
    return rows.groupBy("business_date").agg(F.struct(F.count(F.lit(1)), total(0), total(1)).alias("checksum"))


def publish(audited: Audit, days: list[dt.date], path: str) -> list[dt.date]:
    """Replaces those of the days whose stored rows differ from the audited ones; returns them.

    Compares checksums of the rows themselves, so nothing that could go stale is kept.
    """
    if not days:
        return []
    new = audited.rows.where(F.col("business_date").isin(days))
    spark, changed = new.sparkSession, days
    if S.has_data(spark, path):
        stored = spark.read.schema(new.schema).parquet(path).where(F.col("business_date").isin(days))
        same = checksums(new).join(checksums(stored), ["business_date", "checksum"]).select("business_date").collect()
        changed = sorted(set(days) - {r[0] for r in same})
    if changed:
        S.replace_days(new.where(F.col("business_date").isin(changed)), path, "business_date")
    return changed


def _load_day(audited: Audit, day: dt.date, what: str, table: str, path: str, schema) -> LoadResult:
    _refuse(audited, day, what)
    if not audited.count:
        log.info("no %s for %s; staging %s unchanged", what, day, table)
        stored = S.read_partitioned(audited.rows.sparkSession, path, schema, "business_date")
        return LoadResult(table, day, stored.where(F.col("business_date") == F.lit(day)).count(), "unchanged")
    publish(audited, [day], path)
    log.info("staged %d %s for %s", audited.count, what, day)
    return LoadResult(table, day, audited.count, "replaced")


def _refuse(audited: Audit, day: dt.date, what: str) -> None:
    """Fails if a single day's audit found anything wrong."""
    if audited.bad_times:
        raise LoadError(f"{audited.bad_times} times of {what} are not real times")
    if audited.bad_count:
        raise LoadError(f"{audited.bad_count} of {audited.count} {what} of {day} are invalid")


def load_rates_day(spark: SparkSession, raw_quotes: DataFrame, store: S.Store, day: dt.date) -> LoadResult:
    """Load one business day of quotes into staging currencies, replacing that day only."""
    return _load_day(audit_quotes(raw_quotes, day, day), day, "quotes", "currencies", store.currencies, STAGED_RATE_SCHEMA)


def load_transactions_day(spark: SparkSession, raw_lines: DataFrame, store: S.Store, day: dt.date) -> LoadResult:
    """Load one business day of batch lines into staging transactions, replacing that day only."""
    return _load_day(audit_lines(raw_lines, day, day), day, "lines", "transactions", store.transactions, STAGED_TRANSACTION_SCHEMA)


def load_staging_day(spark: SparkSession, raw_lines: DataFrame, raw_quotes: DataFrame, store: S.Store,
                     day: dt.date) -> list[LoadResult]:
    """One scheduled import: quotes first, then lines; a rates failure stops the job."""
    rates = load_rates_day(spark, raw_quotes, store, day)
    lines = load_transactions_day(spark, raw_lines, store, day)
    return [rates, lines]


def results_frame(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.table_name, r.business_date, r.rows, r.outcome) for r in results],
        "table_name string, business_date date, rows bigint, outcome string",
    )


@dataclass(frozen=True)
class RangeLoad:
    rate_days: list          # days whose quotes are staged
    line_days: list          # days whose lines are staged
    failed: dict             # day -> reason
    written: dict            # table -> days that differed from what was staged before


def load_staging_range(spark: SparkSession, raw_lines: DataFrame, raw_quotes: DataFrame, store: S.Store,
                       first: dt.date, last: dt.date) -> RangeLoad:
    """Load every day of [first, last] as load_staging_day would, in one pass and one write per table.

    A day whose quotes break a rule loads nothing; a day whose lines break a
    rule loads its quotes only.  Failed days are reported and the others go
    on.  Equal to loading the days one by one, in any order.  Days that are
    staged as they should be are not written again.
    """
    quotes, lines = audit_quotes(raw_quotes, first, last), audit_lines(raw_lines, first, last)
    every_day = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    failed = {d: "invalid lines" for d in every_day if lines.bad_times or d in lines.bad_days}
    failed |= {d: "invalid quotes" for d in every_day if quotes.bad_times or d in quotes.bad_days}
    rate_days = quotes.good_days()
    line_days = [d for d in lines.good_days() if d not in failed]
    written = {
        "currencies": publish(quotes, rate_days, store.currencies),
        "transactions": publish(lines, line_days, store.transactions),
    }
    for d, why in sorted(failed.items()):
        log.warning("day %s not loaded: %s", d, why)
    return RangeLoad(rate_days, line_days, failed, written)


def delete_staged_day(spark: SparkSession, store: S.Store, day: dt.date) -> None:
    """Remove one business day from staging transactions."""
    S.delete_day(spark, store.transactions, "business_date", day, STAGED_TRANSACTION_SCHEMA)


def append_lines(raw_lines: DataFrame, store: S.Store) -> None:
    """Append valid typed lines to staging transactions by column name, keeping duplicates."""
    S.append_rows(L.valid_lines(raw_lines), store.transactions, "business_date",
                  tuple(f.name for f in STAGED_TRANSACTION_SCHEMA.fields))


def quarantine_lines(raw_lines: DataFrame, store: S.Store) -> None:
    """Stage all valid lines (every day) and keep rejected lines with reasons in a quarantine table."""
    valid, rejected = batches.split_lines(raw_lines)
    S.replace_days(valid, store.transactions, "business_date")
    rejected.write.mode("overwrite").parquet(store.quarantine)


def stage_all_valid(raw_lines: DataFrame, raw_quotes: DataFrame, store: S.Store) -> None:
    """Stage every valid quote and every valid line of every day (invalid ones left out)."""
    quotes = R.valid_quotes(raw_quotes).select(*[f.name for f in STAGED_RATE_SCHEMA.fields])
    S.replace_days(quotes, store.currencies, "business_date")
    S.replace_days(L.valid_lines(raw_lines).select(*[f.name for f in STAGED_TRANSACTION_SCHEMA.fields]),
                   store.transactions, "business_date")


def data_day_range(raw_lines: DataFrame, raw_quotes: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last business day with a parseable line or quote time."""
    ts = parsing.parse_timestamp(F.col("transaction_dt"))
    a = L.batch_lines(raw_lines).agg(F.min(ts).alias("lo"), F.max(ts).alias("hi")).first()
    qt = parsing.parse_timestamp(F.col("date_update"), parsing.QUOTE_TIME_PATTERN)
    b = raw_quotes.agg(F.min(qt).alias("lo"), F.max(qt).alias("hi")).first()
    los = [x.date() for x in (a["lo"], b["lo"]) if x is not None]
    his = [x.date() for x in (a["hi"], b["hi"]) if x is not None]
    return min(los), max(his)


def replace_day_external(spark: SparkSession, raw_lines: DataFrame, url: str, table: str, day: dt.date,
                         properties: dict | None = None) -> int:
    """Validate day's lines as load_transactions_day does, then replace the day in an
    external SQL table (delete, then insert).  Returns the rows written."""
    from paymart.sources import jdbc

    audited = audit_lines(raw_lines, day, day)
    _refuse(audited, day, "lines")
    jdbc.create_table(spark, url, table, audited.rows, properties)
    jdbc.replace_day(spark, audited.rows, url, table, day, audited.count, properties)
    return audited.count
