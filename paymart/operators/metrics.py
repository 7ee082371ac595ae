"""The daily per-currency mart and the turnover reports built like it.

All measures of a grouping are computed in one groupBy().agg(): Spark plans a
partial aggregate before the shuffle, and for the distinct sender count it
first shuffles on (group keys, sender), so one dominant currency is spread
over its senders and one dominant sender is combined map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart import TARGET_CURRENCY
from paymart.functions import money
from paymart.operators import lines as L
from paymart.operators import rates as R
from paymart.operators.batches import LISTING_BROADCAST_LIMIT
from paymart.schemas import MART_COLUMNS


def amount_total(converted: str = "converted_amount") -> Column:
    """Signed sum of converted amounts (exact; rounded when stored)."""
    return F.sum(converted)


def cnt_transactions() -> Column:
    """Lines, not distinct payments."""
    return F.count(F.lit(1))


def cnt_accounts_make_transactions(account: str = "account_number_from") -> Column:
    """Exact distinct sending accounts."""
    return F.count_distinct(account)


def mart_from_converted(converted: DataFrame, period: Column, period_name: str = "date_update") -> DataFrame:
    """Mart measures of converted lines per (period, currency)."""
    grouped = converted.groupBy(period.alias(period_name), F.col("currency_code").alias("currency_from")).agg(
        amount_total().alias("_total"),
        cnt_transactions().alias("cnt_transactions"),
        cnt_accounts_make_transactions().alias("cnt_accounts_make_transactions"),
    )
    return rounded(grouped, period_name, "currency_from")


def rounded(grouped: DataFrame, *keys: str) -> DataFrame:
    """Mart measures from exact totals (_total) and counts: money rounded once."""
    return grouped.select(
        *keys,
        money.round_money(F.col("_total")).alias("amount_total"),
        "cnt_transactions",
        money.money_per_account(F.col("_total"), F.col("cnt_accounts_make_transactions")).alias(
            "avg_transactions_per_account"
        ),
        "cnt_accounts_make_transactions",
    )


def global_metrics(
    raw_lines: DataFrame,
    raw_quotes: DataFrame,
    first: dt.date | None = None,
    last: dt.date | None = None,
    target: int = TARGET_CURRENCY,
) -> DataFrame:
    """The mart over an inclusive range of business days (None: unbounded).

    One row per (date_update, currency_from) with mart-eligible lines:
    amount_total in the target currency, cnt_transactions, distinct senders and
    amount per sender, money rounded once.  A range's result is the union of
    its single days' results.
    """
    lines = L.mart_lines(raw_lines, first, last)
    return mart_from_staged(lines, R.day_rates(raw_quotes, target, first, last))


def mart_from_staged(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """The mart from typed, mart-eligible lines and day rates."""
    converted = R.convert(lines, rates)
    return mart_from_converted(converted, F.col("business_date")).select(*MART_COLUMNS)


def converted_lines(raw_lines: DataFrame, raw_quotes: DataFrame, first=None, last=None,
                    target: int = TARGET_CURRENCY, keep: tuple[str, ...] = ()) -> DataFrame:
    """Mart-eligible lines with rate and converted_amount."""
    return R.convert(L.mart_lines(raw_lines, first, last, keep), R.day_rates(raw_quotes, target, first, last))


def _mart_select_sql(period: str, where: str = "TRUE") -> str:
    return (
        f"SELECT {period} AS date_update, currency_code AS currency_from, "
        + R.SQL_ROUND_MONEY.format(x="sum(converted_amount)") + " AS amount_total, "
        "count(*) AS cnt_transactions, "
        + R.SQL_MONEY_PER_ACCOUNT.format(t="sum(converted_amount)", n="count(DISTINCT account_number_from)")
        + " AS avg_transactions_per_account, "
        "count(DISTINCT account_number_from) AS cnt_accounts_make_transactions "
        f"FROM converted_lines WHERE {where} GROUP BY 1, 2"
    )


# The mart over every business day, in DuckDB SQL.
GLOBAL_METRICS_SQL = "WITH " + L.VALID_LINES_CTES + "," + R.DAY_RATES_CTES + "\n" + _mart_select_sql("business_date")


def mart_restatement_history(raw_lines: DataFrame, raw_quotes: DataFrame, listing: DataFrame, target: int = TARGET_CURRENCY) -> DataFrame:
    """The mart's rows as they stood after every date on which lines of their day and currency landed.

    A sender counts from the first date that one of its lines landed, so running
    sums over landing dates give exact distinct counts.  Only one row for each
    day, currency and landing date takes part in them.
    """
    landing = listing.select(F.col("object_key").alias("batch_file"), F.col("last_modified").cast("timestamp_ntz").cast("date").alias("landed_on"))
    lines = L.mart_lines(raw_lines, keep=("batch_file",)).join(R.bounded_broadcast(landing, LISTING_BROADCAST_LIMIT), "batch_file")
    key = ["date_update", "currency_from"]
    converted = R.convert(lines, R.day_rates(raw_quotes, target)).withColumnsRenamed({"business_date": key[0], "currency_code": key[1]})
    by_sender = converted.groupBy(*key, "account_number_from", "landed_on").agg(
        amount_total().alias("_total"), cnt_transactions().alias("_lines")
    )
    sums = by_sender.groupBy(*key, "landed_on").agg(F.sum("_total").alias("_landed"), F.sum("_lines").alias("_lines"))
    new = by_sender.groupBy(*key, "account_number_from").agg(F.min("landed_on").alias("landed_on"))
    senders = new.groupBy(*key, "landed_on").agg(F.count(F.lit(1)).alias("_senders"))
    order = Window.partitionBy(*key).orderBy("landed_on")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grouped = sums.join(senders, [*key, "landed_on"], "left").select(
        *key, "landed_on", F.row_number().over(order).alias("version"), F.sum("_landed").over(so_far).alias("_total"),
        F.sum("_lines").over(so_far).cast("bigint").alias("cnt_transactions"),
        F.sum(F.coalesce("_senders", F.lit(0))).over(so_far).cast("bigint").alias("cnt_accounts_make_transactions"),
    )
    change = F.col("amount_total") - F.lag("amount_total", 1, 0).over(order)
    return rounded(grouped, *key, "landed_on", "version").withColumn("amount_change", change.cast("decimal(18,2)"))


# Every version computed anew from all lines landed by its date.
MART_RESTATEMENT_HISTORY_SQL = "WITH " + L.VALID_LINES_CTES + "," + R.DAY_RATES_CTES + """,
landed AS (SELECT c.*, CAST(o.last_modified AS DATE) AS landed_on FROM converted_lines c JOIN batch_objects o ON o.object_key = c.batch_file),
versions AS (SELECT DISTINCT business_date, currency_code, landed_on FROM landed),
m AS (
  SELECT v.business_date AS d, v.currency_code AS c, v.landed_on AS l, sum(x.converted_amount) AS total, count(*) AS n,
         count(DISTINCT x.account_number_from) AS senders
  FROM versions v JOIN landed x ON x.business_date = v.business_date AND x.currency_code = v.currency_code AND x.landed_on <= v.landed_on
  GROUP BY ALL
)
SELECT d, c, l, CAST(row_number() OVER w AS INTEGER), CAST(round(total, 2) AS DECIMAL(18,2)), n,
       """ + R.SQL_MONEY_PER_ACCOUNT.format(t="total", n="senders") + """, senders,
       CAST(round(total, 2) - coalesce(lag(round(total, 2)) OVER w, 0) AS DECIMAL(18,2))
FROM m WINDOW w AS (PARTITION BY d, c ORDER BY l)"""
