"""Transaction lines: picking batch lines, validating and typing them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions import parsing

TYPED_COLUMNS = (
    "operation_id",
    "account_number_from",
    "account_number_to",
    "currency_code",
    "country",
    "status",
    "transaction_type",
    "amount",
    "transaction_dt",
    "business_date",
)


def batch_lines(raw: DataFrame) -> DataFrame:
    """Lines of objects whose name contains 'transactions_batch'; others, such as a
    stale consolidated copy, are skipped."""
    return raw.where(parsing.is_batch_file(F.col("batch_file")))


def day_text_range(first: dt.date | None, last: dt.date | None):
    """A string range on transaction_dt implied by a business-day range.

    Valid times start with their day as 'YYYY-MM-DD', so a day range is also a
    range of the raw text.  Stating it on the text column lets Parquet skip row
    groups by their min/max statistics before anything is parsed.
    """
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col("transaction_dt") >= F.lit(first.isoformat()))
    if last is not None:
        cond = cond & (F.col("transaction_dt") < F.lit((last + dt.timedelta(days=1)).isoformat()))
    return cond


def valid_lines(
    raw: DataFrame,
    first: dt.date | None = None,
    last: dt.date | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Valid batch lines, typed as staged, with business_date, optionally of a day range.

    keep names raw columns to carry along (such as batch_file).
    """
    rows = batch_lines(raw)
    if first is not None or last is not None:
        rows = rows.where(day_text_range(first, last))
    typed = rows.where(parsing.is_valid_line()).select(
        *parsing.typed_line_columns(), *[F.col(k) for k in keep]
    )
    if first is not None:
        typed = typed.where(F.col("business_date") >= F.lit(first))
    if last is not None:
        typed = typed.where(F.col("business_date") <= F.lit(last))
    return typed


def eligible(lines: DataFrame) -> DataFrame:
    """Lines the mart counts: both accounts at least 0 (account 0 is valid)."""
    return lines.where((F.col("account_number_from") >= 0) & (F.col("account_number_to") >= 0))


def mart_lines(raw: DataFrame, first: dt.date | None = None, last: dt.date | None = None,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid, mart-eligible lines of a day range."""
    return eligible(valid_lines(raw, first, last, keep))


def with_problems(raw: DataFrame) -> DataFrame:
    """Batch lines with reasons: the sorted names of columns that break a rule."""
    return batch_lines(raw).withColumn("reasons", parsing.broken_columns())


# DuckDB statement of the same rules, used as an independent check of the
# Spark plans: CTEs `batch_lines`, `valid_lines` and `mart_lines` over a view
# txn_batch_rows.  Prepend with WITH and follow with further CTEs or a query.
VALID_LINES_CTES = r"""
batch_lines AS (
  SELECT * FROM txn_batch_rows WHERE contains(batch_file, 'transactions_batch')
),
valid_lines AS (
  SELECT operation_id,
         CAST(account_number_from AS BIGINT) AS account_number_from,
         CAST(account_number_to AS BIGINT) AS account_number_to,
         CAST(currency_code AS BIGINT) AS currency_code,
         country, status, transaction_type,
         CAST(amount AS DECIMAL(18,2)) AS amount,
         CAST(transaction_dt AS TIMESTAMP) AS transaction_dt,
         CAST(CAST(transaction_dt AS TIMESTAMP) AS DATE) AS business_date,
         batch_file
  FROM batch_lines
  WHERE regexp_full_match(operation_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
    AND regexp_full_match(account_number_from, '-?[0-9]+') AND try_cast(account_number_from AS BIGINT) IS NOT NULL
    AND regexp_full_match(account_number_to, '-?[0-9]+') AND try_cast(account_number_to AS BIGINT) IS NOT NULL
    AND regexp_full_match(currency_code, '-?[0-9]+') AND try_cast(currency_code AS BIGINT) IS NOT NULL
    AND country IS NOT NULL AND strlen(country) <= 20
    AND status IS NOT NULL AND strlen(status) <= 20
    AND transaction_type IS NOT NULL AND strlen(transaction_type) <= 30
    AND regexp_full_match(amount, '-?[0-9]{1,16}(\.[0-9]{1,2})?')
    AND regexp_full_match(transaction_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?')
    AND try_cast(transaction_dt AS TIMESTAMP) IS NOT NULL
),
mart_lines AS (
  SELECT * FROM valid_lines WHERE account_number_from >= 0 AND account_number_to >= 0
)"""


def filter_business_day(df: DataFrame, day: dt.date, ts_col: str = "transaction_dt") -> DataFrame:
    """Rows of one calendar day of a timestamp column (business_date when present)."""
    if "business_date" in df.columns:
        return df.where(F.col("business_date") == F.lit(day))
    return df.where(F.col(ts_col).cast("date") == F.lit(day))


def filter_valid_accounts(tx: DataFrame) -> DataFrame:
    """Typed lines whose sending and receiving accounts are both at least 0."""
    return eligible(tx)
