"""Small building blocks on hand-made rows (values made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException, NumberFormatException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.functions import money, parsing
from paymart.operators import batches, lines, rates
from paymart.streaming import batches as streams
from tests import golden


def test_conform_schema_casts_by_name(spark):
    df = spark.createDataFrame([("7", "12.5", "x")], "b string, a string, extra string")
    schema = T.StructType([T.StructField("a", T.DecimalType(18, 2)), T.StructField("b", T.LongType())])
    assert parsing.conform_schema(df, schema).collect()[0] == (Decimal("12.50"), 7)
    too_big = spark.createDataFrame([("12345678901234567.00", "1")], "a string, b string")
    with pytest.raises((ArithmeticException, NumberFormatException, Exception)):
        parsing.conform_schema(too_big, schema).collect()


def test_business_date_and_day_filter(spark):
    df = spark.createDataFrame([("2022-10-01 23:59:59.999999",), ("2022-10-02 00:00:00",), ("2022-02-30 00:00:00",),
                                (None,)], "transaction_dt string")
    typed = parsing.with_business_date(df)
    assert [r.business_date for r in typed.collect()] == [dt.date(2022, 10, 1), dt.date(2022, 10, 2), None, None]
    assert lines.filter_business_day(typed, dt.date(2022, 10, 1)).count() == 1


def test_check_constraints_counts_rules(spark):
    bad = golden.BATCH_LINES + [("00000000-0000-0000-0000-0000000000zz", "1", "2", "410", "x" * 21, "done", "t",
                                  "1.005", "2022-10-01 01:00:00", "transactions_batch_2.csv")]
    got = {(r.column_name, r.rule): r.violations for r in batches.check_constraints(golden.raw_frames(spark, bad)[0]).collect()}
    assert got == {("operation_id", "malformed"): 1, ("country", "too_long"): 1, ("amount", "malformed"): 1}


def test_valid_accounts_and_target_rates(spark):
    raw_lines, raw_quotes = golden.raw_frames(spark)
    typed = lines.valid_lines(raw_lines)
    assert lines.filter_valid_accounts(typed).count() == 10
    target = rates.select_target_rates(rates.valid_quotes(raw_quotes))
    assert {r.currency_code for r in target.collect()} == {410, 430, 450, 460, 470}
    dedup = rates.dedup_first_quote(rates.valid_quotes(raw_quotes))
    assert dedup.where((F.col("currency_code") == 470)).collect()[0].currency_with_div == Decimal("0.800")


def test_money_helpers(spark):
    df = spark.createDataFrame([(Decimal("0.50"), Decimal("0.125"), 2)], "a decimal(18,2), r decimal(12,3), n long")
    row = df.select(money.convert_amount(F.col("a"), F.col("r")).alias("c"),
                    money.convert_amount(F.col("a"), F.lit(None).cast("decimal(12,3)")).alias("c1")).collect()[0]
    assert row.c == Decimal("0.06250") and row.c1 == Decimal("0.50000")


def test_burst_windows_across_hour_buckets(spark):
    from paymart.operators import accounts

    # Made-up lines: sender 7 makes 30 lines 20 s apart from 10:52:00 (crossing 11:00),
    # with one exact repeat; sender 8 makes 5 lines.  Brute force counts each window.
    base = dt.datetime(2022, 10, 1, 10, 52, 0)
    times = [base + dt.timedelta(seconds=20 * i) for i in range(30)] + [base + dt.timedelta(seconds=20 * 29)]
    rows = [(f"00000000-0000-0000-0000-{i:012d}", "7", "9", "420", "aa", "done", "t", "1.00",
             t.isoformat(sep=" "), "transactions_batch_1.csv") for i, t in enumerate(times)]
    rows += [(f"00000000-0000-0000-0000-1{i:011d}", "8", "9", "420", "aa", "done", "t", "1.00",
              (base + dt.timedelta(minutes=i)).isoformat(sep=" "), "transactions_batch_1.csv") for i in range(5)]
    raw = golden.raw_frames(spark, rows, [])[0]
    got = [tuple(r) for r in accounts.sender_burst_alerts(raw, bucket_minutes=15).collect()]
    counts = [sum(1 for u in times if t - dt.timedelta(minutes=10) <= u <= t) for t in times]
    bursts = [(c, t) for c, t in zip(counts, times) if c >= 20]
    assert got == [(7, dt.date(2022, 10, 1), len(bursts), max(c for c, _ in bursts), min(t for _, t in bursts))]


def _line(i, a, b, amount, t, cur="420", ident=None, status="done"):
    return (ident or f"00000000-0000-0000-0000-{i:012d}", str(a), str(b), cur, "aa", status, "t", amount,
            t, "transactions_batch_1.csv")


def test_round_trips_pair_both_directions(spark):
    from paymart.operators import accounts

    # Made-up flows: 1 <-> 2 on one day, 3 -> 4 only, 5 -> 5 to itself, 6 <-> 7 on different days.
    rows = [_line(1, 1, 2, "10.00", "2022-10-01 01:00:00"), _line(2, 1, 2, "5.00", "2022-10-01 02:00:00"),
            _line(3, 2, 1, "7.50", "2022-10-01 03:00:00"), _line(4, 3, 4, "1.00", "2022-10-01 04:00:00"),
            _line(5, 5, 5, "1.00", "2022-10-01 05:00:00"), _line(6, 6, 7, "1.00", "2022-10-01 06:00:00"),
            _line(7, 7, 6, "1.00", "2022-10-02 06:00:00")]
    raw_lines, raw_quotes = golden.raw_frames(spark, rows, [])
    got = [tuple(r) for r in accounts.round_trip_transfers(raw_lines, raw_quotes).collect()]
    assert got == [(dt.date(2022, 10, 1), 1, 2, 2, 1, Decimal("15.00"), Decimal("7.50"))]


def test_field_conflicts_compare_parsed_values(spark):
    from paymart.operators import payments

    ident = "0000000A-0000-0000-0000-000000000001"
    rows = [_line(1, 1, 2, "150", "2022-10-01 01:00:00", ident=ident, status="queued"),
            _line(2, 1, 2, "150.00", "2022-10-01 01:01:00", ident=ident.lower()),
            _line(3, 1, 3, "9.00", "2022-10-01 01:00:00", ident="00000000-0000-0000-0000-000000000002"),
            _line(4, 1, 2, "9.00", "2022-10-01 01:05:00", cur="430", ident="00000000-0000-0000-0000-000000000002")]
    got = [tuple(r) for r in payments.operation_field_conflicts(golden.raw_frames(spark, rows, [])[0]).collect()]
    assert got == [("00000000-0000-0000-0000-000000000002", ["account_number_to", "currency_code"], 2)]


def test_time_differences_ignore_clock_changes_of_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Asuncion")  # skips the first hour of 2022-10-02
    try:
        row = spark.sql("SELECT timestamp_ntz'2022-10-02 00:00:00' AS a, timestamp_ntz'2022-10-02 01:00:00.000001' AS b")
        assert row.select(parsing.epoch_micros(F.col("b")) - parsing.epoch_micros(F.col("a"))).first()[0] == 3_600_000_001
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_stream_without_late_lines_has_an_empty_alert_table(spark, tmp_path):
    path = str(tmp_path / "alerts")
    streams._write_batch(spark.createDataFrame([], streams.ALERT_SCHEMA), path, 0)
    assert streams.read_batches(spark, path, streams.ALERT_SCHEMA).count() == 0
