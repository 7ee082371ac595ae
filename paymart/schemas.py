"""Declared table layouts of the staging and mart layers."""

from pyspark.sql import types as T

# Column order of a transaction batch file as declared by the staging table.
TRANSACTION_COLUMNS = (
    "operation_id",
    "account_number_from",
    "account_number_to",
    "currency_code",
    "country",
    "status",
    "transaction_type",
    "amount",
    "transaction_dt",
)

# Column order of the currency-rate history file.
RATE_COLUMNS = ("date_update", "currency_code", "currency_code_with", "currency_with_div")

# Statuses after which a payment does not change any more.
FINAL_STATUSES = ("done", "failed", "blocked", "chargeback")

# Byte limits of the declared varchar columns.
TEXT_LIMITS = {"country": 20, "status": 20, "transaction_type": 30}

AMOUNT_TYPE = T.DecimalType(18, 2)
RATE_TYPE = T.DecimalType(12, 3)
CONVERTED_TYPE = T.DecimalType(32, 5)

STAGED_TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("operation_id", T.StringType(), False),
        T.StructField("account_number_from", T.LongType(), False),
        T.StructField("account_number_to", T.LongType(), False),
        T.StructField("currency_code", T.LongType(), False),
        T.StructField("country", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("transaction_type", T.StringType(), False),
        T.StructField("amount", AMOUNT_TYPE, False),
        T.StructField("transaction_dt", T.TimestampNTZType(), False),
        T.StructField("business_date", T.DateType(), False),
    ]
)

STAGED_RATE_SCHEMA = T.StructType(
    [
        T.StructField("date_update", T.TimestampNTZType(), False),
        T.StructField("currency_code", T.LongType(), False),
        T.StructField("currency_code_with", T.LongType(), False),
        T.StructField("currency_with_div", RATE_TYPE, False),
        T.StructField("business_date", T.DateType(), False),
    ]
)

MART_COLUMNS = (
    "date_update",
    "currency_from",
    "amount_total",
    "cnt_transactions",
    "avg_transactions_per_account",
    "cnt_accounts_make_transactions",
)
MART_KEY = ("date_update", "currency_from")

MART_SCHEMA = T.StructType(
    [
        T.StructField("date_update", T.DateType(), False),
        T.StructField("currency_from", T.LongType(), False),
        T.StructField("amount_total", AMOUNT_TYPE, False),
        T.StructField("cnt_transactions", T.LongType(), False),
        T.StructField("avg_transactions_per_account", AMOUNT_TYPE, False),
        T.StructField("cnt_accounts_make_transactions", T.LongType(), False),
    ]
)
