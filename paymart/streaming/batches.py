"""Streaming ingest, mart upkeep, hourly turnover with a lateness cutoff, late-line
alerts, status-event deduplication, and a mart fed by messages.

Rates and the store's listing grow while a stream runs, so jobs take a function
that reads them and call it in every micro-batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paymart import TARGET_CURRENCY
from paymart.functions import money, parsing
from paymart.operators import batches as B
from paymart.operators import lines as L
from paymart.operators import metrics as M
from paymart.operators import rates as R
from paymart.operators.turnover import hour_start
from paymart.plans import mart as mart_plans
from paymart.schemas import RATE_COLUMNS, STAGED_TRANSACTION_SCHEMA, TRANSACTION_COLUMNS
from paymart.sources import csv_store
from paymart.sources import store as S

BATCH_COLUMN = "ingest_batch"
# Micro-batches are cut by the size of their files: their number then follows the data, however small files are.
BYTES_PER_TRIGGER = 1 << 30
DAY_PARTS = 4
# Tasks that look up the files of a micro-batch; Spark's own choice is a task for every file.
LISTING_TASKS = 32
LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
ALERT_SCHEMA = "operation_id string, business_date date, batch_file string, landed timestamp_ntz, delay_hours double"


@dataclass(frozen=True)
class StreamStore:
    """Output tables of the streaming jobs under one root."""

    root: str

    @property
    def staging(self) -> S.Store:
        return S.Store(self.root)

    def table(self, name: str) -> str:
        return f"{self.root}/stream/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/stream/_checkpoints/{name}"


def file_stream(spark: SparkSession, store_uri: str, name_contains: str = "transactions_batch",
                files_per_trigger: int | None = None) -> DataFrame:
    """The paths of arriving batch files in landing (modification time) order; their content is not read.

    A micro-batch takes files of BYTES_PER_TRIGGER together, or files_per_trigger of them if that is given.
    """
    limit = ("maxBytesPerTrigger", BYTES_PER_TRIGGER) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", f"*{name_contains}*")
        .option(*limit)
        .option("maxFileAge", "36500d")
        .load(store_uri)
        .select("path")
    )


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Lets file streams that run meanwhile look up arriving files in LISTING_TASKS tasks, not in one for every file.

    A stream's source follows the session that made it, so this covers the
    stream's whole run; the session gets its own setting back afterwards.
    """
    before = spark.conf.get(LISTING_SETTING)
    spark.conf.set(LISTING_SETTING, LISTING_TASKS)
    try:
        yield
    finally:
        spark.conf.set(LISTING_SETTING, before)


def _arrived_lines(files: DataFrame) -> DataFrame:
    """The lines of a micro-batch's files, as the batch jobs read them.  Every use reads the files again."""
    spark = files.sparkSession  # the stream's own, so that the setting holds for it alone
    spark.conf.set(LISTING_SETTING, LISTING_TASKS)
    return csv_store.scan_csv_batches(spark, [r["path"] for r in files.collect()])


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows, replacing what an earlier run of the same batch wrote.

    Rows of a partition are brought together first, in DAY_PARTS parts, as
    every task would otherwise write a file of its own to every partition.
    """
    if partition_by:
        part = F.pmod(F.xxhash64(*df.columns), F.lit(DAY_PARTS))
        df = df.withColumn("_part", part).repartition(*partition_by, "_part").drop("_part")
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COLUMN)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Everything the micro-batches wrote to path, without the batch column.

    A table that may have no rows yet needs its schema (a DDL string).
    """
    reader = spark.read if schema is None else spark.read.schema(f"{schema}, {BATCH_COLUMN} int")
    return reader.parquet(path).drop(BATCH_COLUMN)


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _landing(listing: DataFrame) -> DataFrame:
    return R.bounded_broadcast(
        listing.select(F.col("object_key").alias("batch_file"),
                       F.col("last_modified").cast("timestamp_ntz").alias("landed")),
        B.LISTING_BROADCAST_LIMIT,
    )


# -- ingest -----------------------------------------------------------------

def ingest_batches(spark: SparkSession, store_uri: str, out: StreamStore, files_per_trigger: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Validate each arriving line: valid ones go to staging (by business day), the rest
    to a quarantine table with reasons."""

    def per_batch(df: DataFrame, batch_id: int) -> None:
        checked = L.with_problems(_arrived_lines(df)).persist()
        try:
            valid, rejected = B.split_checked(checked)
            _write_batch(valid, out.table("transactions"), batch_id, ("business_date",))
            _write_batch(rejected, out.table("quarantine"), batch_id)
        finally:
            checked.unpersist()

    return _start(file_stream(spark, store_uri, files_per_trigger=files_per_trigger), per_batch,
                  out.checkpoint("ingest"), available_now)


def staged_stream_lines(spark: SparkSession, out: StreamStore) -> DataFrame:
    return read_batches(spark, out.table("transactions")).select(*[f.name for f in STAGED_TRANSACTION_SCHEMA.fields])


# -- mart upkeep ------------------------------------------------------------

def _revalue(spark: SparkSession, out: StreamStore, lines_table: str, touched: list, quotes: DataFrame, target: int) -> None:
    """Recomputes the mart's rows of the touched (day, currency) keys over all lines seen so far, and upserts them."""
    if not touched:
        return
    days = sorted({day for day, _ in touched})
    keys = spark.createDataFrame([tuple(k) for k in touched], "date_update date, currency_from bigint")
    seen = read_batches(spark, out.table(lines_table)).where(F.col("business_date").isin(days))
    fresh = M.mart_from_staged(L.eligible(seen), R.day_rates(quotes, target))
    mart_plans.upsert_mart(spark, out.staging, fresh.join(F.broadcast(keys), ["date_update", "currency_from"], "left_semi"))


def maintain_mart(spark: SparkSession, store_uri: str, read_quotes: Callable[[], DataFrame], out: StreamStore,
                  files_per_trigger: int | None = None, available_now: bool = True,
                  target: int = TARGET_CURRENCY) -> StreamingQuery:
    """Keep the daily mart current: after each arrival, recompute every (day, currency)
    its valid lines touch over all lines seen so far, and upsert those keys."""

    def per_batch(df: DataFrame, batch_id: int) -> None:
        _write_batch(L.valid_lines(_arrived_lines(df)), out.table("mart_lines"), batch_id, ("business_date",))
        # Read from what was written: the files would be read and checked again otherwise.
        written = spark.read.schema(T.StructType(STAGED_TRANSACTION_SCHEMA.fields + [T.StructField(BATCH_COLUMN, T.IntegerType())]))
        arrived = written.parquet(out.table("mart_lines")).where(F.col(BATCH_COLUMN) == batch_id)
        touched = L.eligible(arrived).select("business_date", "currency_code").distinct().collect()
        _revalue(spark, out, "mart_lines", touched, read_quotes(), target)

    return _start(file_stream(spark, store_uri, files_per_trigger=files_per_trigger), per_batch,
                  out.checkpoint("mart"), available_now)


# -- hourly turnover with a lateness cutoff -----------------------------------

def hourly_turnover_cutoff(spark: SparkSession, store_uri: str, read_quotes: Callable[[], DataFrame],
                           read_listing: Callable[[], DataFrame], out: StreamStore, lateness_hours: int = 48, files_per_trigger: int | None = None,
                           available_now: bool = True, target: int = TARGET_CURRENCY) -> StreamingQuery:
    """Hourly lines and turnover per currency; a line counts only if its file landed at
    most lateness_hours after its hour ended, later ones are counted as dropped.

    The cutoff is on landing time, not on the largest transaction time seen,
    so a Spark event-time watermark (which would also drop late rows without
    counting them) does not express it.  Instead each micro-batch appends its
    partial sums per hour (partitioned by the hour's day) and its largest
    landing time to a small clock table.  Hours whose cutoff the clock has passed
    since the last micro-batch are closed: their totals are summed
    from the partials of those few days only and written to 'closed_hours'.
    Sums are exact, so totals do not depend on how files are grouped.
    """
    partials_path, closed_path, clock_path = (
        out.table("hourly_partials"), out.table("closed_hours"), out.table("hourly_clock"))
    close_after = dt.timedelta(hours=lateness_hours + 1)
    cutoff = F.expr(f"INTERVAL {lateness_hours + 1} HOURS")

    def per_batch(df: DataFrame, batch_id: int) -> None:
        lines = L.eligible(L.valid_lines(_arrived_lines(df), keep=("batch_file",)))
        conv = R.convert(lines, R.day_rates(read_quotes(), target)).join(_landing(read_listing()), "batch_file", "left")
        hour = hour_start(F.col("transaction_dt"))
        counted = F.col("landed").isNotNull() & (F.col("landed") <= hour + cutoff)
        amount = F.sum(F.when(counted, F.col("converted_amount")))
        partial = conv.groupBy(hour.alias("hour_start"), "currency_code").agg(
            F.count(F.when(counted, 1)).alias("lines"),
            F.count(F.when(~counted, 1)).alias("dropped_lines"),
            F.coalesce(amount, F.lit(0).cast("decimal(38,5)")).alias("amount"),
            F.max("landed").alias("landed"),
        ).withColumn("hour_day", F.col("hour_start").cast("date"))
        _write_batch(partial, partials_path, batch_id, ("hour_day",))
        batch_now = spark.read.parquet(partials_path).where(F.col(BATCH_COLUMN) == batch_id).agg(
            F.max("landed")).first()[0]
        before = None
        if S.has_data(spark, clock_path):
            before = spark.read.parquet(clock_path).where(F.col(BATCH_COLUMN) < batch_id).agg(F.max("now")).first()[0]
        now = max([t for t in (before, batch_now) if t is not None], default=None)
        _write_batch(spark.createDataFrame([(now,)], "now timestamp_ntz"), clock_path, batch_id)
        if now is None or (before is not None and now <= before):
            return
        hi = now - close_after
        lo = before - close_after if before is not None else None
        days = F.col("hour_day") <= F.lit(hi.date())
        window = F.col("hour_start") < parsing.ntz_literal(hi)
        if lo is not None:
            days = days & (F.col("hour_day") >= F.lit(lo.date()))
            window = window & (F.col("hour_start") >= parsing.ntz_literal(lo))
        closing = hourly_totals(read_batches(spark, partials_path).where(days).where(window))
        _write_batch(closing, closed_path, batch_id)

    return _start(file_stream(spark, store_uri, files_per_trigger=files_per_trigger), per_batch,
                  out.checkpoint("hourly"), available_now)


def hourly_totals(partials: DataFrame) -> DataFrame:
    """Hourly rows from the micro-batch partial sums (all of them: the final result)."""
    return partials.groupBy("hour_start", "currency_code").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("dropped_lines").cast("bigint").alias("dropped_lines"),
        money.round_money(F.sum("amount")).alias("amount_420"),
    )


# -- late-line alerts -------------------------------------------------------

def late_line_alerts(spark: SparkSession, store_uri: str, read_listing: Callable[[], DataFrame], out: StreamStore,
                     files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """One alert per batch line whose file landed more than a day after its business day ended."""

    def per_batch(df: DataFrame, batch_id: int) -> None:
        ts = parsing.parse_timestamp(F.col("transaction_dt"))
        lines = _arrived_lines(df).select("operation_id", "batch_file", ts.cast("date").alias("business_date")).where(
            F.col("business_date").isNotNull()
        )
        day_end = F.date_add("business_date", 1).cast("timestamp_ntz")
        alerts = lines.join(_landing(read_listing()), "batch_file").where(
            F.col("landed") > F.date_add("business_date", 2).cast("timestamp_ntz")
        ).select(
            "operation_id", "business_date", "batch_file", "landed",
            ((parsing.epoch_micros(F.col("landed")) - parsing.epoch_micros(day_end)) / F.lit(3_600_000_000.0)).alias("delay_hours"),
        )
        _write_batch(alerts, out.table("late_alerts"), batch_id)

    return _start(file_stream(spark, store_uri, files_per_trigger=files_per_trigger), per_batch,
                  out.checkpoint("alerts"), available_now)


# -- status events ------------------------------------------------------------

def status_events(spark: SparkSession, store_uri: str, read_listing: Callable[[], DataFrame], out: StreamStore,
                  files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """One event per (payment, status): earliest time, first delivering file, deliveries.

    Each micro-batch appends its partial aggregate per key; events_from_partials
    merges them with min/min/sum, so the result does not depend on how the
    files were grouped into batches, and re-deliveries only add deliveries.
    """

    def per_batch(df: DataFrame, batch_id: int) -> None:
        lines = L.valid_lines(_arrived_lines(df), keep=("batch_file",)).join(
            _landing(read_listing()), "batch_file", "left"
        )
        partial = lines.groupBy(
            parsing.normalised_id(F.col("operation_id")).alias("operation_id"),
            parsing.normalised_status(F.col("status")).alias("status"),
        ).agg(
            F.min("transaction_dt").alias("event_dt"),
            F.min(F.struct(F.coalesce("landed", parsing.ntz_literal(dt.datetime(9999, 1, 1))).alias("landed"),
                           F.col("batch_file"))).alias("first"),
            F.count(F.lit(1)).alias("deliveries"),
        )
        _write_batch(partial, out.table("status_partials"), batch_id)

    return _start(file_stream(spark, store_uri, files_per_trigger=files_per_trigger), per_batch,
                  out.checkpoint("events"), available_now)


def events_from_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("operation_id", "status").agg(
        F.min("event_dt").alias("event_dt"),
        F.min("first").alias("_first"),
        F.sum("deliveries").cast("bigint").alias("deliveries"),
    ).select("operation_id", "status", "event_dt", F.col("_first.batch_file").alias("first_file"), "deliveries")


# -- one stream of payments and quotes ----------------------------------------

MESSAGE_SCHEMA = "message_id string, kind string, body string"
QUARANTINE_SCHEMA = f"{MESSAGE_SCHEMA}, reasons array<string>"
QUOTE_TEXT_SCHEMA = ", ".join(f"{c} string" for c in RATE_COLUMNS)


def messages_to_mart(messages: DataFrame, out: StreamStore, available_now: bool = True,
                     target: int = TARGET_CURRENCY) -> StreamingQuery:
    """Stages payments and quotes that arrive in one stream, in any order, and keeps the mart current.

    messages is a stream of MESSAGE_SCHEMA: an id, the kind 'transaction' or
    'currency', and a JSON object of the fields as text.  An id counts once,
    however often it comes; Spark keeps the ids that it has seen in the query's
    state, so a restart neither loses nor repeats messages.  Messages that break
    a rule go to a quarantine table with the names of the columns at fault.  A
    new quote revalues the payments of its day that were counted before.
    """
    spark = messages.sparkSession

    def per_batch(df: DataFrame, batch_id: int) -> None:
        # Stored with their fields: filters on fields would otherwise parse the JSON anew for every use of one.
        fields = ", ".join(f"{c} string" for c in dict.fromkeys([*TRANSACTION_COLUMNS, *RATE_COLUMNS]))
        df = df.withColumn("_fields", F.from_json("body", fields)).persist()
        try:
            parse = lambda kind, columns: df.where(F.col("kind") == kind).select(
                "message_id", "kind", "body", *[F.col(f"_fields.{c}").alias(c) for c in columns])
            lines = parse("transaction", TRANSACTION_COLUMNS).withColumn("reasons", parsing.broken_columns())
            good = lines.where(F.size("reasons") == 0).select(*parsing.typed_line_columns())
            _write_batch(good, out.table("message_lines"), batch_id, ("business_date",))
            quotes = parse("currency", RATE_COLUMNS)
            quotes = quotes.withColumn("reasons", R.broken_quote_columns())
            good_quotes = quotes.where(F.size("reasons") == 0).select(*RATE_COLUMNS)
            _write_batch(good_quotes, out.table("message_quotes"), batch_id)
            unknown = df.where(~F.coalesce(F.col("kind").isin("transaction", "currency"), F.lit(False)))
            faulty = [rows.where(F.size("reasons") > 0).select("message_id", "kind", "body", "reasons") for rows in (lines, quotes)]
            faulty.append(unknown.select("message_id", "kind", "body", F.array(F.lit("kind")).alias("reasons")))
            _write_batch(csv_store.union_batches(faulty), out.table("message_quarantine"), batch_id)
            rates = R.day_rates(good_quotes, target).select("business_date", "currency_code")
            touched = L.eligible(good).select("business_date", "currency_code").union(rates).distinct().collect()
        finally:
            df.unpersist()
        _revalue(spark, out, "message_lines", touched, read_batches(spark, out.table("message_quotes"), QUOTE_TEXT_SCHEMA), target)

    return _start(messages.dropDuplicates(["message_id"]), per_batch, out.checkpoint("messages"), available_now)
