"""Account-level reports: senders, receivers, pairs, cohorts and bursts.

Skew: one sending account can make a large share of all lines.  Every report
here aggregates before it shuffles (partial aggregates combine a hot account
map-side), ranks with window group limits (top-k before the shuffle), or
splits a hot account's time line into bounded buckets.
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

_CTES = "WITH " + L.VALID_LINES_CTES + "," + R.DAY_RATES_CTES + "\n"


def _round(x: str) -> str:
    return R.SQL_ROUND_MONEY.format(x=x)


def sender_daily_activity(raw_lines: DataFrame, raw_quotes: DataFrame, target: int = TARGET_CURRENCY) -> DataFrame:
    """Per sending account and day: lines, distinct payments, currencies and turnover."""
    conv = M.converted_lines(raw_lines, raw_quotes, target=target)
    return conv.groupBy("account_number_from", "business_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(parsing.normalised_id(F.col("operation_id"))).alias("payments"),
        F.count_distinct("currency_code").alias("currencies"),
        money.round_money(F.sum("converted_amount")).alias("turnover_420"),
    )


SENDER_DAILY_ACTIVITY_SQL = _CTES + (
    "SELECT account_number_from, business_date, count(*), count(DISTINCT lower(operation_id)), "
    "count(DISTINCT currency_code), " + _round("sum(converted_amount)") + " FROM converted_lines GROUP BY 1, 2"
)


def receiver_daily_inflow(raw_lines: DataFrame, raw_quotes: DataFrame, target: int = TARGET_CURRENCY) -> DataFrame:
    """Per receiving account and day: incoming lines, distinct senders and inflow."""
    conv = M.converted_lines(raw_lines, raw_quotes, target=target)
    return conv.groupBy("account_number_to", "business_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("account_number_from").alias("senders"),
        money.round_money(F.sum("converted_amount")).alias("inflow_420"),
    )


RECEIVER_DAILY_INFLOW_SQL = _CTES + (
    "SELECT account_number_to, business_date, count(*), count(DISTINCT account_number_from), "
    + _round("sum(converted_amount)") + " FROM converted_lines GROUP BY 1, 2"
)


def top_senders_daily(raw_lines: DataFrame, raw_quotes: DataFrame, k: int = 10,
                      target: int = TARGET_CURRENCY) -> DataFrame:
    """The k senders with the largest exact turnover on each day (ties: lower account first)."""
    conv = M.converted_lines(raw_lines, raw_quotes, target=target)
    per = conv.groupBy("business_date", "account_number_from").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("converted_amount").alias("_turnover")
    )
    w = Window.partitionBy("business_date").orderBy(F.col("_turnover").desc(), F.col("account_number_from"))
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("business_date", "rank", "account_number_from", "lines",
                money.round_money(F.col("_turnover")).alias("turnover_420"))
    )


TOP_SENDERS_DAILY_SQL = _CTES.rstrip() + """,
per AS (SELECT business_date, account_number_from, count(*) AS lines, sum(converted_amount) AS t
        FROM converted_lines GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY business_date ORDER BY t DESC, account_number_from) AS rk FROM per)
SELECT business_date, CAST(rk AS INTEGER), account_number_from, lines, """ + _round("t") + " FROM ranked WHERE rk <= 10"


def top_account_pairs(raw_lines: DataFrame, raw_quotes: DataFrame, first: dt.date | None = None,
                      last: dt.date | None = None, k: int = 100, target: int = TARGET_CURRENCY) -> DataFrame:
    """The k sender-receiver pairs with the largest exact turnover over a day range.

    The pair aggregate is shuffled once; the top k is a TakeOrderedAndProject
    (a top k per partition, then one merge of at most k x partitions rows).
    """
    conv = M.converted_lines(raw_lines, raw_quotes, first, last, target)
    pairs = conv.groupBy("account_number_from", "account_number_to").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(parsing.normalised_id(F.col("operation_id"))).alias("payments"),
        F.sum("converted_amount").alias("_turnover"),
    )
    top = pairs.orderBy(F.col("_turnover").desc(), "account_number_from", "account_number_to").limit(k)
    w = Window.orderBy(F.col("_turnover").desc(), "account_number_from", "account_number_to")
    return top.select(
        F.row_number().over(w).alias("rank"), "account_number_from", "account_number_to", "lines", "payments",
        money.round_money(F.col("_turnover")).alias("turnover_420"),
    )


TOP_ACCOUNT_PAIRS_SQL = _CTES.rstrip() + """,
pairs AS (SELECT account_number_from, account_number_to, count(*) AS lines,
                 count(DISTINCT lower(operation_id)) AS payments, sum(converted_amount) AS t
          FROM converted_lines GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (ORDER BY t DESC, account_number_from, account_number_to) AS rk FROM pairs)
SELECT CAST(rk AS INTEGER), account_number_from, account_number_to, lines, payments, """ + _round("t") + """
FROM ranked WHERE rk <= 100"""


def round_trip_transfers(raw_lines: DataFrame, raw_quotes: DataFrame, target: int = TARGET_CURRENCY) -> DataFrame:
    """Account pairs that pay each other on the same day.

    Lines are first aggregated per (day, sender, receiver); the aggregate is
    joined to itself with the roles swapped, an equi-join on the pair key, so
    no pairs beyond those that actually exchanged money are formed.
    """
    conv = M.converted_lines(raw_lines, raw_quotes, target=target).where(
        F.col("account_number_from") != F.col("account_number_to")
    )
    flows = conv.groupBy("business_date", "account_number_from", "account_number_to").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("converted_amount").alias("amount")
    )
    ab = flows.where(F.col("account_number_from") < F.col("account_number_to")).select(
        "business_date", F.col("account_number_from").alias("account_a"), F.col("account_number_to").alias("account_b"),
        F.col("lines").alias("lines_ab"), F.col("amount").alias("amount_ab"),
    )
    ba = flows.where(F.col("account_number_from") > F.col("account_number_to")).select(
        "business_date", F.col("account_number_to").alias("account_a"), F.col("account_number_from").alias("account_b"),
        F.col("lines").alias("lines_ba"), F.col("amount").alias("amount_ba"),
    )
    both = ab.join(ba, ["business_date", "account_a", "account_b"], "inner")
    return both.select(
        "business_date", "account_a", "account_b", "lines_ab", "lines_ba",
        money.round_money(F.col("amount_ab")).alias("amount_ab_420"),
        money.round_money(F.col("amount_ba")).alias("amount_ba_420"),
    )


ROUND_TRIP_TRANSFERS_SQL = _CTES.rstrip() + """,
flows AS (SELECT business_date, account_number_from AS f, account_number_to AS t, count(*) AS n, sum(converted_amount) AS s
          FROM converted_lines WHERE account_number_from <> account_number_to GROUP BY 1, 2, 3)
SELECT a.business_date, a.f, a.t, a.n, b.n, """ + _round("a.s") + ", " + _round("b.s") + """
FROM flows a JOIN flows b ON a.business_date = b.business_date AND a.f = b.t AND a.t = b.f
WHERE a.f < a.t"""


def first_seen_senders(raw_lines: DataFrame) -> DataFrame:
    """Per day: distinct senders, and those making their first ever eligible payment."""
    daily = L.mart_lines(raw_lines).select("business_date", "account_number_from").distinct()
    first = F.min("business_date").over(Window.partitionBy("account_number_from"))
    return (
        daily.withColumn("_first", first)
        .groupBy("business_date")
        .agg(
            F.count(F.lit(1)).alias("senders"),
            F.count(F.when(F.col("_first") == F.col("business_date"), 1)).alias("new_senders"),
        )
    )


FIRST_SEEN_SENDERS_SQL = "WITH " + L.VALID_LINES_CTES + """,
daily AS (SELECT DISTINCT business_date, account_number_from FROM mart_lines),
firsts AS (SELECT account_number_from, min(business_date) AS d FROM daily GROUP BY 1)
SELECT business_date, count(*), count(*) FILTER (WHERE d = business_date)
FROM daily JOIN firsts USING (account_number_from) GROUP BY 1"""


def rolling_active_senders(raw_lines: DataFrame, window_days: int = 7) -> DataFrame:
    """Per day and currency, distinct senders and lines over the window_days days ending that day.

    Distinct counts over a sliding range are not a Spark window function, so
    each (day, currency, sender) aggregate is offered to the window_days days
    it belongs to and counted there: a constant fan-out of an aggregate, with
    no per-group collection.  Only days that have lines get rows.
    """
    eligible = L.mart_lines(raw_lines)
    daily = eligible.groupBy("business_date", "currency_code", "account_number_from").agg(
        F.count(F.lit(1)).alias("n")
    )
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))).alias("k"), "*"
    ).withColumn("day", F.date_add("business_date", F.col("k")))
    counted = spread.groupBy("day", "currency_code").agg(
        F.count_distinct("account_number_from").alias("senders_7d"), F.sum("n").alias("lines_7d")
    )
    active_days = eligible.select(F.col("business_date").alias("day")).distinct()
    return counted.join(active_days, "day", "left_semi").select(
        F.col("day").alias("business_date"), "currency_code", "senders_7d", "lines_7d"
    )


ROLLING_ACTIVE_SENDERS_SQL = "WITH " + L.VALID_LINES_CTES + """,
days AS (SELECT DISTINCT business_date AS d FROM mart_lines)
SELECT d, currency_code, count(DISTINCT account_number_from), count(*)
FROM days JOIN mart_lines m ON m.business_date BETWEEN d - INTERVAL 6 DAY AND d
GROUP BY 1, 2"""


def week_start(day) -> F.Column:
    """The Monday starting the week of a date."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def weekly_sender_retention(raw_lines: DataFrame) -> DataFrame:
    """Cohorts of senders by first active week, and how many send in each later week.

    Offsets run up to the last week in the data, zero counts included.  The
    cohort x offset grid has one row per pair of weeks, never per account.
    """
    active = L.mart_lines(raw_lines).select(
        "account_number_from", week_start(F.col("business_date")).alias("week")
    ).distinct()
    cohorts = active.groupBy("account_number_from").agg(F.min("week").alias("cohort_week"))
    counted = (
        active.join(cohorts, "account_number_from")
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_senders"))
    )
    sizes = counted.where("week_offset = 0").select("cohort_week", F.col("active_senders").alias("cohort_size"))
    last_week = active.agg(F.max("week")).first()[0]
    if last_week is None:
        return counted.select("cohort_week", "week_offset", F.lit(0).cast("bigint").alias("cohort_size"),
                              F.col("active_senders")).limit(0)
    grid = sizes.select(
        "cohort_week", "cohort_size",
        F.explode(F.sequence(F.lit(0), (F.datediff(F.lit(last_week), "cohort_week") / 7).cast("int"))).alias(
            "week_offset"),
    )
    return grid.join(counted, ["cohort_week", "week_offset"], "left").select(
        "cohort_week", "week_offset", "cohort_size",
        F.coalesce(F.col("active_senders"), F.lit(0)).cast("bigint").alias("active_senders"),
    )


WEEKLY_SENDER_RETENTION_SQL = "WITH " + L.VALID_LINES_CTES + """,
active AS (SELECT DISTINCT account_number_from, date_trunc('week', business_date)::DATE AS w FROM mart_lines),
cohorts AS (SELECT account_number_from, min(w) AS cw FROM active GROUP BY 1),
sizes AS (SELECT cw, count(*) AS n FROM cohorts GROUP BY 1),
last AS (SELECT max(w) AS lw FROM active),
grid AS (SELECT cw, n, unnest(range(0, CAST(datediff('day', cw, lw) / 7 AS BIGINT) + 1)) AS k FROM sizes, last),
counted AS (SELECT c.cw, CAST(datediff('day', c.cw, a.w) / 7 AS BIGINT) AS k, count(*) AS m
            FROM active a JOIN cohorts c USING (account_number_from) GROUP BY 1, 2)
SELECT grid.cw, CAST(grid.k AS INTEGER), grid.n, coalesce(counted.m, 0)
FROM grid LEFT JOIN counted ON grid.cw = counted.cw AND grid.k = counted.k"""


def sender_burst_alerts(raw_lines: DataFrame, window_minutes: int = 10, threshold: int = 20,
                        bucket_minutes: int = 60) -> DataFrame:
    """Senders with lines whose preceding window_minutes hold at least threshold lines.

    A window partitioned by sender alone would put a hot sender's whole history
    in one task.  Instead lines are split into (sender, bucket) partitions of
    bucket_minutes; each line is also copied, as context only, into the next
    bucket when it lies within window_minutes of that bucket's start.  Every
    window [t - w, t] then lies inside its own bucket's partition, and a
    partition holds at most one bucket plus one window of one sender.
    """
    w_us = window_minutes * 60 * 1_000_000
    b_us = bucket_minutes * 60 * 1_000_000
    if w_us > b_us:
        raise ValueError("the window must not be longer than a bucket")
    lines = L.mart_lines(raw_lines).select(
        "account_number_from", "transaction_dt", "business_date",
        parsing.epoch_micros(F.col("transaction_dt")).alias("_us"),
    )
    lines = lines.withColumn("_bucket", F.floor(F.col("_us") / b_us))
    owned = lines.withColumn("_own", F.lit(True))
    context = (
        lines.where(F.col("_us") >= (F.col("_bucket") + 1) * b_us - w_us)
        .withColumn("_bucket", F.col("_bucket") + 1)
        .withColumn("_own", F.lit(False))
    )
    w = (
        Window.partitionBy("account_number_from", "_bucket")
        .orderBy("_us")
        .rangeBetween(-w_us, 0)
    )
    counted = owned.unionByName(context).withColumn("_in_window", F.count(F.lit(1)).over(w)).where("_own")
    bursts = counted.where(F.col("_in_window") >= threshold)
    return bursts.groupBy("account_number_from", "business_date").agg(
        F.count(F.lit(1)).alias("bursts"),
        F.max("_in_window").alias("max_in_window"),
        F.min("transaction_dt").alias("first_burst_dt"),
    )


SENDER_BURST_ALERTS_SQL = "WITH " + L.VALID_LINES_CTES + """,
counted AS (
  SELECT account_number_from, business_date, transaction_dt,
         count(*) OVER (PARTITION BY account_number_from ORDER BY transaction_dt
                        RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW) AS n
  FROM mart_lines
)
SELECT account_number_from, business_date, count(*), max(n), min(transaction_dt)
FROM counted WHERE n >= 20 GROUP BY 1, 2"""


def sender_concentration(raw_lines: DataFrame) -> DataFrame:
    """Per day: eligible lines, senders, the sender with most lines (ties: lowest account),
    its share, and the Herfindahl index of sender shares (1 = one sender makes all lines).

    A rising index flags a day dominated by few accounts, which is also the skew
    a cluster job has to absorb.
    """
    per = L.mart_lines(raw_lines).groupBy("business_date", "account_number_from").agg(
        F.count(F.lit(1)).alias("n")
    )
    day = per.groupBy("business_date").agg(
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("senders"),
        F.max(F.struct(F.col("n"), (-F.col("account_number_from")).alias("neg"))).alias("_top"),
        F.sum(F.col("n") * F.col("n")).alias("_sq"),
    )
    return day.select(
        "business_date", "lines", "senders",
        (-F.col("_top.neg")).alias("top_sender"),
        (F.col("_top.n") / F.col("lines")).alias("top_share"),
        (F.col("_sq").cast("double") / (F.col("lines").cast("double") * F.col("lines"))).alias("hhi"),
    )


SENDER_CONCENTRATION_SQL = "WITH " + L.VALID_LINES_CTES + """,
per AS (SELECT business_date, account_number_from AS a, count(*) AS n FROM mart_lines GROUP BY 1, 2)
SELECT business_date, sum(n), count(*), arg_max(a, (n, -a)), CAST(max(n) AS DOUBLE) / sum(n),
       CAST(sum(n * n) AS DOUBLE) / (CAST(sum(n) AS DOUBLE) * sum(n))
FROM per GROUP BY 1"""
