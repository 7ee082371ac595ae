"""Money that really moved: payments whose latest line says done, each counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart import TARGET_CURRENCY
from paymart.functions import money, parsing
from paymart.operators import lines as L
from paymart.operators import payments as P
from paymart.operators import rates as R

_SUM_TYPE = "decimal(28,2)"


def settled_turnover(raw_lines: DataFrame, raw_quotes: DataFrame, target: int = TARGET_CURRENCY) -> DataFrame:
    """Per day and currency, turnover of completed payments beside that of all lines the mart counts.

    The lines are first combined per payment, day and currency, so finding a
    payment's latest line ranks a few rows and not its repeated deliveries.
    Amounts of one day and currency share a rate and are converted as a sum.
    """
    counted = (F.col("account_number_from") >= 0) & (F.col("account_number_to") >= 0)
    status = parsing.normalised_status(F.col("status"))
    latest = F.struct(
        "transaction_dt", P.status_rank(status).alias("rank"), status.alias("status"), "amount", "currency_code",
        "account_number_from", "account_number_to",
    )
    each = L.valid_lines(raw_lines).groupBy(
        parsing.normalised_id(F.col("operation_id")).alias("id"), "business_date", "currency_code"
    ).agg(
        F.count(F.when(counted, 1)).alias("lines"), F.sum(F.when(counted, F.col("amount"))).alias("total"), F.max(latest).alias("last")
    )
    settled = (
        (F.col("last") == F.col("newest")) & (F.col("last.status") == "done")
        & (F.col("last.account_number_from") >= 0) & (F.col("last.account_number_to") >= 0)
    )
    sums = each.withColumn("newest", F.max("last").over(Window.partitionBy("id"))).groupBy("business_date", "currency_code").agg(
        F.sum("lines").alias("mart_lines"), F.sum("total").cast(_SUM_TYPE).alias("total"),
        F.count(F.when(settled, 1)).alias("settled_payments"),
        F.coalesce(F.sum(F.when(settled, F.col("last.amount"))), F.lit(0)).cast(_SUM_TYPE).alias("settled"),
    ).where("mart_lines > 0")
    rates = R.bounded_broadcast(R.day_rates(raw_quotes, target))
    in_target = lambda c: money.round_money(F.col(c) * F.coalesce("rate", F.lit(1).cast("decimal(12,3)")))
    return sums.join(rates, ["business_date", "currency_code"], "left").select(
        "business_date", "currency_code", "mart_lines", in_target("total").alias("mart_amount_420"),
        "settled_payments", in_target("settled").alias("settled_amount_420"),
    )


def account_daily_positions(raw_lines: DataFrame) -> DataFrame:
    """Per account, currency and day: money sent and received through completed payments, and the running position.

    An account has at most one row per currency and day when positions are
    summed up, however many payments it makes.
    """
    done = P.current_state(raw_lines).where("status = 'done'")
    side = lambda account, sent, received: F.struct(F.col(account).alias("account"), sent.alias("sent"), received.alias("received"))
    none = F.lit(0).cast("decimal(18,2)")
    sides = F.array(
        side("account_number_from", F.col("amount"), none), side("account_number_to", none, F.col("amount"))
    )
    days = done.select("currency_code", F.col("transaction_dt").cast("date").alias("business_date"), F.explode(sides).alias("s")).groupBy(
        "s.account", "currency_code", "business_date"
    ).agg(F.sum("s.sent").cast(_SUM_TYPE).alias("sent"), F.sum("s.received").cast(_SUM_TYPE).alias("received"))
    so_far = Window.partitionBy("account", "currency_code").orderBy("business_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("net", (F.col("received") - F.col("sent")).cast(_SUM_TYPE)).withColumn(
        "position", F.sum("net").over(so_far).cast(_SUM_TYPE)
    )


# Turnover of completed payments beside the mart's, in DuckDB SQL.
SETTLED_TURNOVER_SQL = "WITH " + L.VALID_LINES_CTES + "," + R.DAY_RATES_CTES + P.STATE_CTE + """,
mart AS (
  SELECT business_date, currency_code, count(*) AS mart_lines, sum(converted_amount) AS total
  FROM converted_lines GROUP BY ALL
),
settled AS (
  SELECT CAST(s.transaction_dt AS DATE) AS business_date, s.currency_code, count(*) AS n,
         sum(s.amount * coalesce(r.rate, 1)) AS total
  FROM state s LEFT JOIN day_rates r
    ON r.business_date = CAST(s.transaction_dt AS DATE) AND r.currency_code = s.currency_code
  WHERE s.status = 'done' AND s.account_number_from >= 0 AND s.account_number_to >= 0 GROUP BY ALL
)
SELECT m.business_date, m.currency_code, m.mart_lines, CAST(round(m.total, 2) AS DECIMAL(18,2)) AS mart_amount_420,
       coalesce(s.n, 0) AS settled_payments, CAST(round(coalesce(s.total, 0), 2) AS DECIMAL(18,2)) AS settled_amount_420
FROM mart m LEFT JOIN settled s USING (business_date, currency_code)"""

# Every account's daily movements and running position, in DuckDB SQL.
ACCOUNT_DAILY_POSITIONS_SQL = "WITH " + L.VALID_LINES_CTES + P.STATE_CTE + """,
sides AS (
  SELECT account_number_from AS account, currency_code, CAST(transaction_dt AS DATE) AS business_date,
         amount AS sent, 0 AS received FROM state WHERE status = 'done'
  UNION ALL
  SELECT account_number_to, currency_code, CAST(transaction_dt AS DATE), 0, amount FROM state WHERE status = 'done'
),
days AS (
  SELECT account, currency_code, business_date, sum(sent) AS sent, sum(received) AS received FROM sides GROUP BY ALL
)
SELECT account, currency_code, business_date, CAST(sent AS DECIMAL(28,2)) AS sent, CAST(received AS DECIMAL(28,2)) AS received,
       CAST(received - sent AS DECIMAL(28,2)) AS net,
       CAST(sum(received - sent) OVER (PARTITION BY account, currency_code ORDER BY business_date) AS DECIMAL(28,2)) AS position
FROM days"""
