"""Turnover reports in the reporting currency, all built on converted lines.

Each report is one groupBy().agg() over mart-eligible lines joined to the
(broadcast, size-checked) day rates, so each is a single shuffle of partial
aggregates.  Money sums stay exact and are rounded once at the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart import TARGET_CURRENCY
from paymart.functions import money, parsing
from paymart.operators import lines as L
from paymart.operators import metrics as M
from paymart.operators import rates as R
from paymart.schemas import MART_COLUMNS

_CTES = "WITH " + L.VALID_LINES_CTES + "," + R.DAY_RATES_CTES + "\n"


def _round(x: str) -> str:
    return R.SQL_ROUND_MONEY.format(x=x)


def converted_transactions(raw_lines: DataFrame, raw_quotes: DataFrame, target: int = TARGET_CURRENCY) -> DataFrame:
    """Each mart-eligible line with its day rate (null when none) and converted amount."""
    conv = M.converted_lines(raw_lines, raw_quotes, target=target)
    return conv.select(*L.TYPED_COLUMNS, "rate", "converted_amount")


CONVERTED_TRANSACTIONS_SQL = _CTES + (
    "SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, "
    "transaction_type, amount, transaction_dt, business_date, rate, CAST(converted_amount AS DECIMAL(32,5)) "
    "FROM converted_lines"
)


def monthly_metrics(raw_lines: DataFrame, raw_quotes: DataFrame, target: int = TARGET_CURRENCY) -> DataFrame:
    """The mart's measures per calendar month and currency; senders distinct over the month."""
    conv = M.converted_lines(raw_lines, raw_quotes, target=target)
    out = M.mart_from_converted(conv, F.trunc("business_date", "month"), "month")
    return out.select("month", *MART_COLUMNS[1:])


MONTHLY_METRICS_SQL = _CTES + (
    "SELECT date_trunc('month', business_date)::DATE AS month, currency_code AS currency_from, "
    + _round("sum(converted_amount)") + ", count(*), "
    + R.SQL_MONEY_PER_ACCOUNT.format(t="sum(converted_amount)", n="count(DISTINCT account_number_from)")
    + ", count(DISTINCT account_number_from) FROM converted_lines GROUP BY 1, 2"
)


def gross_and_net_turnover(raw_lines: DataFrame, raw_quotes: DataFrame, target: int = TARGET_CURRENCY) -> DataFrame:
    """Positive and negative converted amounts apart, and their net, per day and currency."""
    conv = M.converted_lines(raw_lines, raw_quotes, target=target)
    c, a = F.col("converted_amount"), F.col("amount")
    zero = F.lit(0).cast("decimal(38,5)")
    return conv.groupBy("business_date", "currency_code").agg(
        money.round_money(F.coalesce(F.sum(F.when(a > 0, c)), zero)).alias("gross_in"),
        money.round_money(F.coalesce(F.sum(F.when(a < 0, c)), zero)).alias("gross_out"),
        money.round_money(F.sum(c)).alias("net"),
        F.count(F.when(a == 0, 1)).alias("zero_lines"),
    )


GROSS_AND_NET_TURNOVER_SQL = _CTES + (
    "SELECT business_date, currency_code, "
    + _round("coalesce(sum(converted_amount) FILTER (WHERE amount > 0), 0)") + ", "
    + _round("coalesce(sum(converted_amount) FILTER (WHERE amount < 0), 0)") + ", "
    + _round("sum(converted_amount)") + ", count(*) FILTER (WHERE amount = 0) "
    "FROM converted_lines GROUP BY 1, 2"
)


def status_breakdown(raw_lines: DataFrame, raw_quotes: DataFrame, target: int = TARGET_CURRENCY) -> DataFrame:
    """Lines and turnover per day, currency and normalised status (no status filter)."""
    conv = M.converted_lines(raw_lines, raw_quotes, target=target)
    return conv.groupBy(
        "business_date", "currency_code", parsing.normalised_status(F.col("status")).alias("status")
    ).agg(F.count(F.lit(1)).alias("lines"), money.round_money(F.sum("converted_amount")).alias("amount_420"))


STATUS_BREAKDOWN_SQL = _CTES + (
    "SELECT business_date, currency_code, lower(trim(status, ' ')), count(*), " + _round("sum(converted_amount)")
    + " FROM converted_lines GROUP BY 1, 2, 3"
)


def transaction_type_mix(raw_lines: DataFrame, raw_quotes: DataFrame, target: int = TARGET_CURRENCY) -> DataFrame:
    """Lines, distinct payments and turnover per day and transaction type."""
    conv = M.converted_lines(raw_lines, raw_quotes, target=target)
    return conv.groupBy("business_date", "transaction_type").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(parsing.normalised_id(F.col("operation_id"))).alias("payments"),
        money.round_money(F.sum("converted_amount")).alias("amount_420"),
    )


TRANSACTION_TYPE_MIX_SQL = _CTES + (
    "SELECT business_date, transaction_type, count(*), count(DISTINCT lower(operation_id)), "
    + _round("sum(converted_amount)") + " FROM converted_lines GROUP BY 1, 2"
)


def country_currency_turnover(raw_lines: DataFrame, raw_quotes: DataFrame, first: dt.date | None = None,
                              last: dt.date | None = None, target: int = TARGET_CURRENCY) -> DataFrame:
    """Turnover and distinct senders per normalised country and currency over a day range."""
    conv = M.converted_lines(raw_lines, raw_quotes, first, last, target)
    return conv.groupBy(F.lower(F.trim(F.col("country"))).alias("country"), "currency_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("account_number_from").alias("senders"),
        money.round_money(F.sum("converted_amount")).alias("amount_420"),
    )


COUNTRY_CURRENCY_TURNOVER_SQL = _CTES + (
    "SELECT lower(trim(country, ' ')), currency_code, count(*), count(DISTINCT account_number_from), "
    + _round("sum(converted_amount)") + " FROM converted_lines GROUP BY 1, 2"
)


def hour_start(ts) -> F.Column:
    """A timestamp_ntz truncated to the hour, staying in timestamp_ntz."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hourly_turnover(raw_lines: DataFrame, raw_quotes: DataFrame, target: int = TARGET_CURRENCY) -> DataFrame:
    """Lines and turnover per hour of transaction time and currency."""
    conv = M.converted_lines(raw_lines, raw_quotes, target=target)
    return conv.groupBy(hour_start(F.col("transaction_dt")).alias("hour_start"), "currency_code").agg(
        F.count(F.lit(1)).alias("lines"), money.round_money(F.sum("converted_amount")).alias("amount_420")
    )


HOURLY_TURNOVER_SQL = _CTES + (
    "SELECT date_trunc('hour', transaction_dt), currency_code, count(*), " + _round("sum(converted_amount)")
    + " FROM converted_lines GROUP BY 1, 2"
)


def excluded_lines_report(raw_lines: DataFrame, raw_quotes: DataFrame, target: int = TARGET_CURRENCY) -> DataFrame:
    """Valid lines the mart leaves out for a negative account, and their converted value."""
    excluded = L.valid_lines(raw_lines).where(
        (F.col("account_number_from") < 0) | (F.col("account_number_to") < 0)
    )
    conv = R.convert(excluded, R.day_rates(raw_quotes, target))
    return conv.groupBy("business_date", "currency_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("account_number_from") < 0, 1)).alias("from_negative"),
        F.count(F.when(F.col("account_number_to") < 0, 1)).alias("to_negative"),
        money.round_money(F.sum("converted_amount")).alias("amount_420"),
    )


EXCLUDED_LINES_REPORT_SQL = "WITH " + L.VALID_LINES_CTES + "," + R.DAY_RATES_CTES + """,
excl AS (
  SELECT v.*, CAST(v.amount AS DECIMAL(26,2)) * coalesce(r.rate, CAST(1 AS DECIMAL(12,3))) AS conv
  FROM valid_lines v LEFT JOIN day_rates r USING (business_date, currency_code)
  WHERE v.account_number_from < 0 OR v.account_number_to < 0
)
SELECT business_date, currency_code, count(*), count(*) FILTER (WHERE account_number_from < 0),
       count(*) FILTER (WHERE account_number_to < 0), """ + _round("sum(conv)") + " FROM excl GROUP BY 1, 2"


def rate_coverage_gaps(raw_lines: DataFrame, raw_quotes: DataFrame, target: int = TARGET_CURRENCY) -> DataFrame:
    """(day, currency) pairs with eligible lines but no day rate, so amounts pass unconverted."""
    quotes = R.valid_quotes(raw_quotes).where(F.col("currency_code_with") == target)
    rates = R.target_rates(quotes, target).select("business_date", "currency_code", "rate")
    other_times = (
        quotes.where(~R.is_midnight(F.col("date_update")))
        .select("business_date", "currency_code")
        .distinct()
        .withColumn("has_other_quote", F.lit(True))
    )
    gaps = (
        R.convert(L.mart_lines(raw_lines), rates)
        .where(F.col("rate").isNull() & (F.col("currency_code") != target))
        .groupBy("business_date", "currency_code")
        .agg(F.count(F.lit(1)).alias("lines"), money.round_money(F.sum("amount")).alias("unconverted_amount"))
    )
    return gaps.join(R.bounded_broadcast(other_times), ["business_date", "currency_code"], "left").select(
        "business_date", "currency_code", "lines", "unconverted_amount",
        F.coalesce(F.col("has_other_quote"), F.lit(False)).alias("has_other_quote"),
    )


RATE_COVERAGE_GAPS_SQL = _CTES + """
SELECT business_date, currency_code, count(*), """ + _round("sum(amount)") + """,
       EXISTS (SELECT 1 FROM valid_quotes q WHERE q.currency_code_with = 420
               AND q.business_date = c.business_date AND q.currency_code = c.currency_code
               AND q.date_update <> CAST(q.business_date AS TIMESTAMP))
FROM converted_lines c WHERE rate IS NULL AND currency_code <> 420 GROUP BY 1, 2"""


def asof_rate_metrics(raw_lines: DataFrame, raw_quotes: DataFrame, days_back: int = 7,
                      target: int = TARGET_CURRENCY) -> DataFrame:
    """The mart converting with the latest day rate of the day or the days_back days
    before it, instead of falling back to 1; rate_date names the day used."""
    asof = R.asof_day_rates(R.day_rates(raw_quotes, target), days_back).where(F.col("currency_code") != target)
    lines = L.mart_lines(raw_lines)
    conv = lines.join(R.bounded_broadcast(asof), ["business_date", "currency_code"], "left").withColumn(
        "converted_amount", money.convert_amount(F.col("amount"), F.col("rate"))
    )
    grouped = conv.groupBy(F.col("business_date").alias("date_update"), F.col("currency_code").alias("currency_from")).agg(
        F.sum("converted_amount").alias("_total"),
        F.count(F.lit(1)).alias("cnt_transactions"),
        F.count_distinct("account_number_from").alias("cnt_accounts_make_transactions"),
        F.max("rate_date").alias("rate_date"),
    )
    return grouped.select(
        "date_update", "currency_from",
        money.round_money(F.col("_total")).alias("amount_total"),
        "cnt_transactions",
        money.money_per_account(F.col("_total"), F.col("cnt_accounts_make_transactions")).alias(
            "avg_transactions_per_account"),
        "cnt_accounts_make_transactions", "rate_date",
    )


ASOF_RATE_METRICS_SQL = "WITH " + L.VALID_LINES_CTES + "," + R.DAY_RATES_CTES + """,
asof_rates AS (
  SELECT m.business_date, m.currency_code,
         arg_max(r.rate, r.business_date) AS rate, max(r.business_date) AS rate_date
  FROM (SELECT DISTINCT business_date, currency_code FROM mart_lines) m
  JOIN day_rates r ON r.currency_code = m.currency_code
   AND r.business_date BETWEEN m.business_date - INTERVAL 7 DAY AND m.business_date
  WHERE m.currency_code <> 420
  GROUP BY 1, 2
),
conv AS (
  SELECT m.*, a.rate_date, CAST(m.amount AS DECIMAL(26,2)) * coalesce(a.rate, CAST(1 AS DECIMAL(12,3))) AS c
  FROM mart_lines m LEFT JOIN asof_rates a USING (business_date, currency_code)
)
SELECT business_date, currency_code, """ + _round("sum(c)") + ", count(*), " + R.SQL_MONEY_PER_ACCOUNT.format(
    t="sum(c)", n="count(DISTINCT account_number_from)") + """,
       count(DISTINCT account_number_from), max(rate_date)
FROM conv GROUP BY 1, 2"""


def turnover_day_over_day(mart: DataFrame) -> DataFrame:
    """Each mart row against the previous calendar day and the trailing seven-day mean.

    Windows are partitioned by currency over one row per day, so a partition
    holds one row per day of history whatever the fact volume.
    """
    day_no = F.datediff(F.col("date_update"), F.lit("1970-01-01"))
    by_day = Window.partitionBy("currency_from").orderBy(day_no)
    prev = F.lag("amount_total").over(by_day)
    prev_day = F.lag("date_update").over(by_day)
    trailing = Window.partitionBy("currency_from").orderBy(day_no).rangeBetween(-7, -1)
    out = mart.select(
        "date_update", "currency_from", "amount_total",
        F.when(prev_day == F.date_sub("date_update", 1), prev).alias("prev_amount"),
        F.avg(F.col("amount_total").cast("double")).over(trailing).alias("avg_7d"),
    )
    change = F.when(
        F.col("prev_amount") != 0, F.col("amount_total").cast("double") / F.col("prev_amount").cast("double") - 1
    )
    return out.select("date_update", "currency_from", "amount_total", "prev_amount", change.alias("change"), "avg_7d")


TURNOVER_DAY_OVER_DAY_SQL = "WITH " + L.VALID_LINES_CTES + "," + R.DAY_RATES_CTES + """,
mart AS (""" + M._mart_select_sql("business_date") + """)
SELECT a.date_update, a.currency_from, a.amount_total, p.amount_total,
       CASE WHEN p.amount_total <> 0 THEN CAST(a.amount_total AS DOUBLE) / CAST(p.amount_total AS DOUBLE) - 1 END,
       (SELECT avg(CAST(b.amount_total AS DOUBLE)) FROM mart b WHERE b.currency_from = a.currency_from
          AND b.date_update BETWEEN a.date_update - INTERVAL 7 DAY AND a.date_update - INTERVAL 1 DAY)
FROM mart a LEFT JOIN mart p ON p.currency_from = a.currency_from AND p.date_update = a.date_update - INTERVAL 1 DAY"""


def currency_turnover_share(raw_lines: DataFrame, raw_quotes: DataFrame, target: int = TARGET_CURRENCY) -> DataFrame:
    """Each source currency's share of a business day's turnover in the reporting currency.

    Shares come from unrounded sums; a day whose turnover nets to zero has none.
    """
    conv = M.converted_lines(raw_lines, raw_quotes, target=target)
    sums = conv.groupBy("business_date", "currency_code").agg(F.sum("converted_amount").alias("own"))
    day = F.sum("own").over(Window.partitionBy("business_date"))
    return sums.withColumn("day", day).select(
        "business_date", "currency_code", F.round("own", 2).cast("decimal(18,2)").alias("amount_420"),
        F.round("day", 2).cast("decimal(18,2)").alias("day_amount_420"),
        F.when(F.col("day") != 0, F.col("own").cast("double") / F.col("day").cast("double")).alias("share"),
    )
