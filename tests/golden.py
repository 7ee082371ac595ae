"""A small hand-made payments day with known mart results.

All ids, accounts and amounts are made up for the tests.
"""

RATE_LINES = [
    ("2022-10-01 00:00:00", "410", "420", "1.050"),
    ("2022-10-01 00:00:00", "410", "420", "1.050"),
    ("2022-10-01 00:00:00", "410", "430", "9.000"),
    ("2022-10-01 00:00:00", "430", "420", "0.125"),
    ("2022-10-01 09:00:00", "450", "420", "2.000"),
    ("2022-10-01 00:00:00", "420", "460", "4.000"),
    ("2022-09-30 00:00:00", "460", "420", "3.000"),
    ("2022-10-01 00:00:00", "470", "420", "0.900"),
    ("2022-10-01 00:00:00", "470", "420", "0.800"),
]

_B = "transactions_batch_1.csv"
BATCH_LINES = [
    ("00000000-0000-0000-0000-000000000001", "1", "2", "410", "aa", "queued", "transfer", "100.00", "2022-10-01 00:00:00", _B),
    ("00000000-0000-0000-0000-000000000001", "1", "2", "410", "aa", "done", "transfer", "100.00", "2022-10-01 00:00:05", _B),
    ("00000000-0000-0000-0000-000000000002", "0", "0", "410", "aa", "done", "refund", "-20.00", "2022-10-01 23:59:59.999999", _B),
    ("00000000-0000-0000-0000-000000000003", "-1", "2", "410", "aa", "done", "transfer", "500.00", "2022-10-01 10:00:00", _B),
    ("00000000-0000-0000-0000-000000000004", "3", "-1", "410", "aa", "done", "transfer", "500.00", "2022-10-01 10:00:00", _B),
    ("00000000-0000-0000-0000-000000000005", "1", "2", "420", "bb", "done", "transfer", "10.00", "2022-10-01 11:00:00", _B),
    ("00000000-0000-0000-0000-000000000006", "4", "2", "430", "bb", "done", "transfer", "0.50", "2022-10-01 12:00:00", _B),
    ("00000000-0000-0000-0000-000000000007", "8", "2", "430", "bb", "done", "transfer", "0.50", "2022-10-01 12:30:00", _B),
    ("00000000-0000-0000-0000-000000000008", "5", "2", "450", "cc", "done", "transfer", "7.00", "2022-10-01 13:00:00", _B),
    ("00000000-0000-0000-0000-000000000009", "6", "2", "460", "cc", "failed", "transfer", "8.00", "2022-10-01 14:00:00", _B),
    ("00000000-0000-0000-0000-00000000000a", "7", "2", "470", "cc", "done", "transfer", "10.00", "2022-10-01 15:00:00", _B),
    ("00000000-0000-0000-0000-00000000000b", "1", "2", "410", "aa", "done", "transfer", "50.00", "2022-10-02 00:00:00", _B),
    # A stale consolidated copy that batch scans must skip.
    ("00000000-0000-0000-0000-00000000000c", "1", "2", "410", "aa", "done", "transfer", "999.00", "2022-10-01 01:00:00", "transactions_all.csv"),
]

EXPECTED_MART_2022_10_01 = [
    ("2022-10-01", 410, "189.00", 3, "94.50", 2),
    ("2022-10-01", 420, "10.00", 1, "10.00", 1),
    ("2022-10-01", 430, "0.13", 2, "0.06", 2),
    ("2022-10-01", 450, "7.00", 1, "7.00", 1),
    ("2022-10-01", 460, "8.00", 1, "8.00", 1),
    ("2022-10-01", 470, "8.00", 1, "8.00", 1),
]

LINE_SCHEMA = (
    "operation_id string, account_number_from string, account_number_to string, currency_code string, "
    "country string, status string, transaction_type string, amount string, transaction_dt string, batch_file string"
)
QUOTE_SCHEMA = "date_update string, currency_code string, currency_code_with string, currency_with_div string"


def raw_frames(spark, lines=None, quotes=None):
    return (
        spark.createDataFrame(lines if lines is not None else BATCH_LINES, LINE_SCHEMA),
        spark.createDataFrame(quotes if quotes is not None else RATE_LINES, QUOTE_SCHEMA),
    )


def expected_rows(rows=EXPECTED_MART_2022_10_01):
    import datetime as dt
    from decimal import Decimal

    return sorted(
        (dt.date.fromisoformat(d), c, Decimal(t), n, Decimal(a), k) for d, c, t, n, a, k in rows
    )
