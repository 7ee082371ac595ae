"""Daily, seven-day and monthly measures kept current from newly landed lines alone.

What a run saves can be merged with what others saved: exact sums and counts
per day and currency, and the senders of each as bitmaps over blocks of account
numbers.  A late line therefore changes every period that holds its day without
reading any earlier line.  Each run writes one partition of the saved tables,
named for the run; running it again replaces that partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart import TARGET_CURRENCY
from paymart.operators import lines as L
from paymart.operators import metrics as M
from paymart.operators import rates as R

SUMS_SCHEMA = "business_date date, currency_code bigint, amount decimal(38,2), lines bigint, run string"
SENDERS_SCHEMA = "business_date date, currency_code bigint, block bigint, senders binary, run string"


def save_lines(raw_lines: DataFrame, state: str, run: str) -> None:
    """Saves what the periods need of one run's newly landed lines under the folder `state`.

    A bitmap covers 32,768 account numbers in 4 kB, which suits numbers that are
    given out in sequence, as bank accounts are.
    """
    lines = L.mart_lines(raw_lines)
    key = ["business_date", "currency_code"]
    sender = F.col("account_number_from")
    sums = lines.groupBy(*key).agg(F.sum("amount").cast("decimal(38,2)").alias("amount"), F.count(F.lit(1)).alias("lines"))
    senders = lines.groupBy(*key, F.bitmap_bucket_number(sender).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(sender)).alias("senders")
    )
    for rows, name in ((sums, "sums"), (senders, "senders")):
        (
            rows.withColumn("run", F.lit(run)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("run").parquet(f"{state}/{name}")
        )


def _periods(days: Column, active: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows, once for each period that holds their day; seven-day periods end on active days only."""
    ends = F.array(
        F.struct(F.lit("day").alias("period"), days.alias("period_end")),
        F.struct(F.lit("month").alias("period"), F.last_day(days).alias("period_end")),
        *[F.struct(F.lit("seven_days").alias("period"), F.date_add(days, i).alias("period_end")) for i in range(7)],
    )
    each = rows.select("*", F.explode(ends).alias("_in")).select("*", "_in.*").drop("_in")
    active = R.bounded_broadcast(active.select(F.col("business_date").alias("_active")).distinct(), 1_000_000)
    ended = each.join(active, F.col("period_end") == F.col("_active"), "left")
    return ended.where((F.col("period") != "seven_days") | F.col("_active").isNotNull()).drop("_active")


def period_metrics(spark: SparkSession, state: str, raw_quotes: DataFrame, target: int = TARGET_CURRENCY) -> DataFrame:
    """The mart's measures per business day, seven days ending on each business day, and month, from saved runs.

    Every line counts at its own day's rate and every sender once a period.
    """
    sums = spark.read.schema(SUMS_SCHEMA).parquet(f"{state}/sums")
    senders = spark.read.schema(SENDERS_SCHEMA).parquet(f"{state}/senders")
    converted = R.convert(sums, R.day_rates(raw_quotes, target))
    key = ["period", "period_end", "currency_code"]
    day = F.col("business_date")
    totals = _periods(day, sums, converted).groupBy(*key).agg(
        F.sum("converted_amount").alias("_total"), F.sum("lines").cast("bigint").alias("cnt_transactions")
    )
    blocks = _periods(day, sums, senders).groupBy(*key, "block").agg(F.bitmap_count(F.bitmap_or_agg("senders")).alias("n"))
    counts = blocks.groupBy(*key).agg(F.sum("n").cast("bigint").alias("cnt_accounts_make_transactions"))
    joined = totals.join(counts, key).withColumnRenamed("currency_code", "currency_from")
    return M.rounded(joined, "period", "period_end", "currency_from")


# All periods computed at once from all lines.
PERIOD_METRICS_SQL = "WITH " + L.VALID_LINES_CTES + "," + R.DAY_RATES_CTES + """,
days AS (SELECT DISTINCT business_date AS d FROM converted_lines),
in_periods AS (
  SELECT 'day' AS period, business_date AS period_end, * FROM converted_lines
  UNION ALL SELECT 'month', last_day(business_date), * FROM converted_lines
  UNION ALL SELECT 'seven_days', d, c.* FROM converted_lines c JOIN days ON business_date BETWEEN d - 6 AND d
),
m AS (
  SELECT period, period_end, currency_code, sum(converted_amount) AS total, count(*) AS n, count(DISTINCT account_number_from) AS senders
  FROM in_periods GROUP BY ALL
)
SELECT period, period_end, currency_code, CAST(round(total, 2) AS DECIMAL(18,2)), n,
       """ + R.SQL_MONEY_PER_ACCOUNT.format(t="total", n="senders") + """, senders
FROM m"""
