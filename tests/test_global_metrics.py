from paymart import queries
from paymart.operators import metrics
from tests.compare import assert_same_rows


def test_global_metrics_matches_sql(spark, mid_dir):
    assert_same_rows(queries.global_metrics(spark, mid_dir), mid_dir, metrics.GLOBAL_METRICS_SQL)


def test_global_metrics_odd_rows(spark, odd_dir):
    assert_same_rows(queries.global_metrics(spark, odd_dir), odd_dir, metrics.GLOBAL_METRICS_SQL)


import datetime as dt

from tests import golden


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_golden_day(spark):
    lines, quotes = golden.raw_frames(spark)
    day = dt.date(2022, 10, 1)
    got = metrics.global_metrics(lines, quotes, day, day)
    assert _rows(got) == golden.expected_rows()


def test_range_is_union_of_days(spark):
    lines, quotes = golden.raw_frames(spark)
    whole = _rows(metrics.global_metrics(lines, quotes))
    days = []
    for d in (dt.date(2022, 10, 1), dt.date(2022, 10, 2)):
        days += _rows(metrics.global_metrics(lines, quotes, d, d))
    assert whole == sorted(days)


def test_rounding_happens_once(spark):
    # Converted total 0.10499 over 21 senders: the average is 0.00, not 0.01.
    lines = [
        (f"00000000-0000-0000-0000-{i:012d}", str(i), "2", "430", "aa", "done", "t", "0.00", "2022-10-01 01:00:00",
         "transactions_batch_9.csv")
        for i in range(1, 21)
    ] + [("00000000-0000-0000-0000-000000000099", "99", "2", "430", "aa", "done", "t", "0.01",
          "2022-10-01 01:00:00", "transactions_batch_9.csv")]
    quotes = [("2022-10-01", "430", "420", "10.499")]
    raw_lines, raw_quotes = golden.raw_frames(spark, lines, quotes)
    row = metrics.global_metrics(raw_lines, raw_quotes).collect()[0]
    assert str(row.amount_total) == "0.10"
    assert str(row.avg_transactions_per_account) == "0.00"
    assert row.cnt_transactions == 21
    assert row.cnt_accounts_make_transactions == 21


def test_negative_tie_rounds_away_from_zero(spark):
    lines = [("00000000-0000-0000-0000-000000000001", "1", "2", "430", "aa", "done", "t", "-1.00",
              "2022-10-01 01:00:00", "transactions_batch_1.csv")]
    quotes = [("2022-10-01 00:00:00", "430", "420", "0.125")]
    raw_lines, raw_quotes = golden.raw_frames(spark, lines, quotes)
    row = metrics.global_metrics(raw_lines, raw_quotes).collect()[0]
    assert str(row.amount_total) == "-0.13"
    assert str(row.avg_transactions_per_account) == "-0.13"
