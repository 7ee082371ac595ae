"""One-pass approximate reports for dashboards over the whole history.

All three use mergeable sketches that Spark aggregates partially on each
executor and merges after the shuffle, so memory per group is bounded by the
sketch size, not by the group's rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart import TARGET_CURRENCY
from paymart.operators import lines as L
from paymart.operators import metrics as M
from paymart.operators import rates as R


def approx_distinct_senders(raw_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct senders per day and currency (HyperLogLog++), exact line counts.

    With rsd = 0.01 the estimate is within a few percent; HLL++ is exact-ish
    for small counts because it starts in sparse mode.
    """
    return L.mart_lines(raw_lines).groupBy("business_date", "currency_code").agg(
        F.approx_count_distinct("account_number_from", rsd).alias("senders_estimate"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_amount_quantiles(raw_lines: DataFrame, raw_quotes: DataFrame, first: dt.date | None = None,
                            last: dt.date | None = None, accuracy: int = 10_000,
                            target: int = TARGET_CURRENCY) -> DataFrame:
    """Approximate p50, p90 and p99 of converted line amounts per source currency.

    percentile_approx keeps a Greenwald-Khanna summary per group; with
    accuracy 10000 the rank error is at most 1/10000 of the group's lines.
    """
    conv = M.converted_lines(raw_lines, raw_quotes, first, last, target)
    value = F.col("converted_amount").cast("double")
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    return conv.groupBy("currency_code").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "currency_code", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_heavy_senders(raw_lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Per day, senders making at least share of the day's eligible lines.

    A one-pass count per (day, sender): partial aggregates on every executor
    collapse a hot sender to one row per task before the shuffle, so its
    volume never reaches a single reducer.  The day totals are a second
    aggregate over those counts (one row per sender), joined back on the day.
    The counts are exact, well inside the allowed error.
    """
    per = L.mart_lines(raw_lines).groupBy("business_date", "account_number_from").agg(
        F.count(F.lit(1)).alias("lines_estimate")
    )
    totals = per.groupBy("business_date").agg(F.sum("lines_estimate").alias("_day"))
    return (
        per.join(totals, "business_date")
        .where(F.col("lines_estimate") >= F.lit(share) * F.col("_day"))
        .select("business_date", "account_number_from", "lines_estimate",
                (F.col("lines_estimate") / F.col("_day")).alias("share_estimate"))
    )


_CTES = "WITH " + L.VALID_LINES_CTES

# Exact versions of the estimates, the yardstick the approximations are held to.
EXACT_DISTINCT_SENDERS_SQL = _CTES + """
SELECT business_date, currency_code, count(DISTINCT account_number_from), count(*) FROM mart_lines GROUP BY 1, 2"""

EXACT_HEAVY_SENDERS_SQL = _CTES + """,
per AS (SELECT business_date, account_number_from, count(*) AS n FROM mart_lines GROUP BY 1, 2),
tot AS (SELECT business_date, sum(n) AS t FROM per GROUP BY 1)
SELECT business_date, account_number_from, n, CAST(n AS DOUBLE) / t FROM per JOIN tot USING (business_date)
WHERE n >= 0.01 * t"""
