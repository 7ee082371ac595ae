"""The currency-rate history: validation, day rates and their use in conversions.

A day rate is the rate into the reporting currency that the mart applies: the
lowest rounded rate among valid quotes stamped exactly at midnight of the day.
No earlier day, other time of day or inverse pair is used; without one the
amount passes at rate 1.

Rates are a dimension: at most one row per (day, currency), so the table is
bounded by days x currencies whatever the fact volume.  It is broadcast into
fact joins only after its row count has been checked against a limit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart import TARGET_CURRENCY
from paymart.functions import money, parsing
from paymart.schemas import RATE_TYPE

# Upper bound of rows for broadcasting a rate table into a fact join
# (about 40 bytes a row, so at most ~80 MB per executor).
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for df only when its row count is at most limit.

    Beyond the limit the join falls back to a shuffle join, which AQE can still
    turn into a broadcast at run time if the side proves small.
    """
    return F.broadcast(df) if df.count() <= limit else df


def parsed_quotes(raw: DataFrame) -> DataFrame:
    """Every quote line with typed columns (null where unparseable) and is_valid."""
    ts = parsing.parse_timestamp(F.col("date_update"), parsing.QUOTE_TIME_PATTERN)
    src = parsing.parse_bigint(F.col("currency_code"), parsing.DIGITS_PATTERN)
    dst = parsing.parse_bigint(F.col("currency_code_with"), parsing.DIGITS_PATTERN)
    rate = parsing.parse_rate(F.col("currency_with_div"))
    return raw.select(
        F.col("date_update").alias("date_update_text"),
        F.col("currency_code").alias("currency_code_text"),
        F.col("currency_code_with").alias("currency_code_with_text"),
        F.col("currency_with_div").alias("rate_text"),
        ts.alias("date_update"),
        src.alias("currency_code"),
        dst.alias("currency_code_with"),
        rate.alias("currency_with_div"),
        (ts.isNotNull() & src.isNotNull() & dst.isNotNull() & rate.isNotNull()).alias("is_valid"),
    )


def broken_quote_columns() -> F.Column:
    """Sorted names of the columns of a quote line that do not parse; empty for a valid quote."""
    parsed = {
        "currency_code": parsing.parse_bigint(F.col("currency_code"), parsing.DIGITS_PATTERN),
        "currency_code_with": parsing.parse_bigint(F.col("currency_code_with"), parsing.DIGITS_PATTERN),
        "currency_with_div": parsing.parse_rate(F.col("currency_with_div")),
        "date_update": parsing.parse_timestamp(F.col("date_update"), parsing.QUOTE_TIME_PATTERN),
    }
    return F.filter(F.array(*[F.when(value.isNull(), F.lit(name)) for name, value in parsed.items()]), lambda x: x.isNotNull())


def valid_quotes(raw: DataFrame) -> DataFrame:
    """Valid quotes typed as staged, with business_date = the day of date_update."""
    return parsed_quotes(raw).where("is_valid").select(
        "date_update",
        "currency_code",
        "currency_code_with",
        "currency_with_div",
        F.col("date_update").cast("date").alias("business_date"),
    )


def is_midnight(ts) -> F.Column:
    return ts == ts.cast("date").cast("timestamp_ntz")


def target_rates(quotes: DataFrame, target: int = TARGET_CURRENCY) -> DataFrame:
    """Day rates into target from typed quotes: one row per (business_date, currency_code)
    with rate (lowest), quotes (lines, repeats count) and distinct_rates."""
    return (
        quotes.where((F.col("currency_code_with") == target) & is_midnight(F.col("date_update")))
        .groupBy(F.col("date_update").cast("date").alias("business_date"), "currency_code")
        .agg(
            F.min("currency_with_div").alias("rate"),
            F.count(F.lit(1)).alias("quotes"),
            F.count_distinct("currency_with_div").alias("distinct_rates"),
        )
    )


def day_rates(raw_quotes: DataFrame, target: int = TARGET_CURRENCY, first=None, last=None) -> DataFrame:
    """(business_date, currency_code, rate) from the raw rate history, optionally of a day range.

    A day range is also stated on the raw date_update text (valid quote times
    start with their day), so the scan can skip row groups.
    """
    quotes = raw_quotes
    if first is not None:
        quotes = quotes.where(F.col("date_update") >= F.lit(first.isoformat()))
    if last is not None:
        quotes = quotes.where(F.col("date_update") < F.lit((last + dt.timedelta(days=1)).isoformat()))
    return target_rates(valid_quotes(quotes), target).select("business_date", "currency_code", "rate")


def dedup_first_quote(quotes: DataFrame) -> DataFrame:
    """One quote per (currency pair, timestamp): the lowest rate among conflicting repeats.

    A ranked window would be the literal form; a grouped min gives the same row
    with a partial aggregate before the shuffle.
    """
    return quotes.groupBy("date_update", "currency_code", "currency_code_with").agg(
        F.min("currency_with_div").alias("currency_with_div")
    )


def convert(lines: DataFrame, rates: DataFrame, checked: bool = True) -> DataFrame:
    """Left-join each line to its day rate and add rate and converted_amount.

    Join keys are (business_date, currency_code); the rate side has one row per
    key, so no line is lost or doubled.
    """
    side = bounded_broadcast(rates) if checked else rates
    return lines.join(side, ["business_date", "currency_code"], "left").withColumn(
        "converted_amount", money.convert_amount(F.col("amount"), F.col("rate"))
    )


def asof_day_rates(rates: DataFrame, days_back: int = 7) -> DataFrame:
    """For each (day, currency) whose rate exists within the previous days_back days,
    the latest such rate and its date.

    Expressed as a bounded range expansion: every day rate is offered to the
    days_back + 1 days it can serve, then the latest offer per target day wins.
    The expansion multiplies a dimension table by a constant, never the facts.
    """
    offers = rates.select(
        F.col("currency_code"),
        F.col("rate"),
        F.col("business_date").alias("rate_date"),
        F.explode(F.sequence(F.lit(0), F.lit(days_back))).alias("k"),
    ).withColumn("business_date", F.date_add("rate_date", F.col("k")))
    w = Window.partitionBy("business_date", "currency_code").orderBy(F.col("rate_date").desc())
    return (
        offers.withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select("business_date", "currency_code", "rate", "rate_date")
    )


# DuckDB statement of quote validation and day rates: CTEs `parsed_quotes`,
# `valid_quotes` and `day_rates` (into currency 420) over a view rate_quotes.
DAY_RATES_CTES = r"""
parsed_quotes AS (
  SELECT date_update AS date_update_text, currency_code AS currency_code_text,
         currency_code_with AS currency_code_with_text, currency_with_div AS rate_text,
         CASE WHEN regexp_full_match(date_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?)?')
              THEN try_cast(date_update AS TIMESTAMP) END AS date_update,
         CASE WHEN regexp_full_match(currency_code, '[0-9]+') THEN try_cast(currency_code AS BIGINT) END AS currency_code,
         CASE WHEN regexp_full_match(currency_code_with, '[0-9]+') THEN try_cast(currency_code_with AS BIGINT) END AS currency_code_with,
         CASE WHEN regexp_full_match(currency_with_div, '[0-9]+(\.[0-9]+)?')
               AND round(try_cast(currency_with_div AS DECIMAL(38,18)), 3) <= 999999999.999
              THEN CAST(round(try_cast(currency_with_div AS DECIMAL(38,18)), 3) AS DECIMAL(12,3)) END AS currency_with_div
  FROM rate_quotes
),
valid_quotes AS (
  SELECT date_update, currency_code, currency_code_with, currency_with_div,
         CAST(date_update AS DATE) AS business_date
  FROM parsed_quotes
  WHERE date_update IS NOT NULL AND currency_code IS NOT NULL
    AND currency_code_with IS NOT NULL AND currency_with_div IS NOT NULL
),
target_quotes AS (
  SELECT * FROM valid_quotes
  WHERE currency_code_with = 420 AND date_update = CAST(business_date AS TIMESTAMP)
),
day_rates AS (
  SELECT business_date, currency_code, min(currency_with_div) AS rate,
         count(*) AS quotes, count(DISTINCT currency_with_div) AS distinct_rates
  FROM target_quotes GROUP BY 1, 2
),
converted_lines AS (
  SELECT m.*, r.rate,
         CAST(m.amount AS DECIMAL(26,2)) * coalesce(r.rate, CAST(1 AS DECIMAL(12,3))) AS converted_amount
  FROM mart_lines m LEFT JOIN day_rates r USING (business_date, currency_code)
)"""

# DuckDB: money total rounded half away from zero to cents.
SQL_ROUND_MONEY = "CAST(round({x}, 2) AS DECIMAL(18,2))"
# DuckDB: exact total / n rounded once, half away from zero, to cents.
SQL_MONEY_PER_ACCOUNT = (
    "CAST(CAST(sign(CAST({t} * 100000 AS HUGEINT)) * ((2 * abs(CAST({t} * 100000 AS HUGEINT)) + 1000 * {n})"
    " // (2000 * {n})) AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2))"
)


def daily_target_rates(raw_quotes: DataFrame, target: int = TARGET_CURRENCY) -> DataFrame:
    """Per day and source currency: the applied rate, the quotes behind it and how many differ."""
    return target_rates(valid_quotes(raw_quotes), target)


DAILY_TARGET_RATES_SQL = "WITH " + DAY_RATES_CTES + "\nSELECT business_date, currency_code, rate, quotes, distinct_rates FROM day_rates"


def rate_day_changes(raw_quotes: DataFrame, target: int = TARGET_CURRENCY) -> DataFrame:
    """Each day rate against the currency's previous day rate: change and gap in days.

    The window is partitioned by currency over one row per day with a rate.
    """
    rates = day_rates(raw_quotes, target)
    w = Window.partitionBy("currency_code").orderBy("business_date")
    out = rates.select(
        "business_date", "currency_code", "rate",
        F.lag("business_date").over(w).alias("prev_date"),
        F.lag("rate").over(w).alias("prev_rate"),
    )
    return out.select(
        "business_date", "currency_code", "rate", "prev_date", "prev_rate",
        F.when(F.col("prev_rate") != 0, F.col("rate").cast("double") / F.col("prev_rate").cast("double") - 1).alias("change"),
        F.datediff("business_date", "prev_date").alias("gap_days"),
    )


RATE_DAY_CHANGES_SQL = "WITH " + DAY_RATES_CTES + """,
l AS (SELECT business_date, currency_code, rate,
             lag(business_date) OVER (PARTITION BY currency_code ORDER BY business_date) AS pd,
             lag(rate) OVER (PARTITION BY currency_code ORDER BY business_date) AS pr FROM day_rates)
SELECT business_date, currency_code, rate, pd, pr,
       CASE WHEN pr <> 0 THEN CAST(rate AS DOUBLE) / CAST(pr AS DOUBLE) - 1 END,
       CAST(datediff('day', pd, business_date) AS INTEGER) FROM l"""


def cross_rate_consistency(raw_quotes: DataFrame, tolerance: float = 0.02,
                           target: int = TARGET_CURRENCY) -> DataFrame:
    """Direct midnight quotes between two non-target currencies that deviate from the
    rate implied through the target currency by more than tolerance."""
    quotes = valid_quotes(raw_quotes).where(is_midnight(F.col("date_update")))
    lowest = quotes.groupBy("business_date", "currency_code", "currency_code_with").agg(
        F.min("currency_with_div").alias("direct_rate")
    )
    into_target = lowest.where((F.col("currency_code_with") == target) & (F.col("direct_rate") != 0))
    ra = into_target.select("business_date", "currency_code", F.col("direct_rate").alias("_ra"))
    rb = into_target.select("business_date", F.col("currency_code").alias("currency_code_with"),
                            F.col("direct_rate").alias("_rb"))
    direct = lowest.where((F.col("currency_code") != target) & (F.col("currency_code_with") != target))
    joined = direct.join(ra, ["business_date", "currency_code"]).join(rb, ["business_date", "currency_code_with"])
    implied = F.col("_ra").cast("double") / F.col("_rb").cast("double")
    out = joined.select(
        "business_date", "currency_code", "currency_code_with", "direct_rate", implied.alias("implied_rate"),
        (F.col("direct_rate").cast("double") / implied - 1).alias("deviation"),
    )
    return out.where(F.abs("deviation") > tolerance)


CROSS_RATE_CONSISTENCY_SQL = "WITH " + DAY_RATES_CTES + """,
low AS (SELECT business_date, currency_code AS a, currency_code_with AS b, min(currency_with_div) AS r
        FROM valid_quotes WHERE date_update = CAST(business_date AS TIMESTAMP) GROUP BY 1, 2, 3),
t AS (SELECT * FROM low WHERE b = 420 AND r <> 0),
j AS (SELECT d.business_date, d.a, d.b, d.r, CAST(x.r AS DOUBLE) / CAST(y.r AS DOUBLE) AS implied
      FROM low d JOIN t x ON x.business_date = d.business_date AND x.a = d.a
                 JOIN t y ON y.business_date = d.business_date AND y.a = d.b
      WHERE d.a <> 420 AND d.b <> 420)
SELECT business_date, a, b, r, implied, CAST(r AS DOUBLE) / implied - 1 FROM j
WHERE abs(CAST(r AS DOUBLE) / implied - 1) > 0.02"""


def rate_quote_anomalies(raw_quotes: DataFrame) -> DataFrame:
    """Problem quotes: invalid lines, exact repeats, conflicting midnight repeats, off-midnight stamps."""
    p = parsed_quotes(raw_quotes)
    text_key = [F.col("date_update_text").alias("date_update"), F.col("currency_code_text").alias("currency_code"),
                F.col("currency_code_with_text").alias("currency_code_with")]
    null_rate = F.lit(None).cast(RATE_TYPE)
    invalid = p.where(~F.col("is_valid")).groupBy(*text_key).agg(F.count(F.lit(1)).alias("lines")).select(
        F.lit("invalid").alias("kind"), "date_update", "currency_code", "currency_code_with", "lines",
        null_rate.alias("min_rate"), null_rate.alias("max_rate"),
    )
    valid = p.where("is_valid")
    repeated_texts = (
        valid.groupBy("date_update_text", "currency_code_text", "currency_code_with_text", "rate_text")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("date_update_text", "currency_code_text", "currency_code_with_text")
        .distinct()
    )
    repeat = (
        valid.join(repeated_texts, ["date_update_text", "currency_code_text", "currency_code_with_text"], "left_semi")
        .groupBy(*text_key)
        .agg(F.count(F.lit(1)).alias("lines"), F.min("currency_with_div").alias("min_rate"),
             F.max("currency_with_div").alias("max_rate"))
        .select(F.lit("repeat").alias("kind"), "date_update", "currency_code", "currency_code_with", "lines",
                "min_rate", "max_rate")
    )
    norm_key = [F.substring(F.col("date_update").cast("string"), 1, 19).alias("date_update"),
                F.col("currency_code").cast("string").alias("currency_code"),
                F.col("currency_code_with").cast("string").alias("currency_code_with")]
    stats = [F.count(F.lit(1)).alias("lines"), F.min("currency_with_div").alias("min_rate"),
             F.max("currency_with_div").alias("max_rate")]
    midnight = is_midnight(F.col("date_update"))
    conflict = (
        valid.where(midnight)
        .groupBy(*norm_key)
        .agg(*stats, F.count_distinct("currency_with_div").alias("_k"))
        .where("_k > 1")
        .select(F.lit("conflict").alias("kind"), "date_update", "currency_code", "currency_code_with", "lines",
                "min_rate", "max_rate")
    )
    off = (
        valid.where(~midnight)
        .groupBy(*norm_key)
        .agg(*stats)
        .select(F.lit("off_midnight").alias("kind"), "date_update", "currency_code", "currency_code_with", "lines",
                "min_rate", "max_rate")
    )
    return invalid.unionByName(repeat).unionByName(conflict).unionByName(off)


RATE_QUOTE_ANOMALIES_SQL = "WITH " + DAY_RATES_CTES + """,
pv AS (SELECT *, date_update IS NOT NULL AND currency_code IS NOT NULL AND currency_code_with IS NOT NULL
                 AND currency_with_div IS NOT NULL AS ok FROM parsed_quotes),
rep AS (SELECT DISTINCT date_update_text, currency_code_text, currency_code_with_text FROM pv WHERE ok
        GROUP BY date_update_text, currency_code_text, currency_code_with_text, rate_text HAVING count(*) > 1)
SELECT 'invalid', date_update_text, currency_code_text, currency_code_with_text, count(*),
       CAST(NULL AS DECIMAL(12,3)), CAST(NULL AS DECIMAL(12,3))
FROM pv WHERE NOT ok GROUP BY 2, 3, 4
UNION ALL
SELECT 'repeat', date_update_text, currency_code_text, currency_code_with_text, count(*), min(currency_with_div),
       max(currency_with_div)
FROM pv SEMI JOIN rep USING (date_update_text, currency_code_text, currency_code_with_text) WHERE ok GROUP BY 2, 3, 4
UNION ALL
SELECT 'conflict', strftime(date_update, '%Y-%m-%d %H:%M:%S'), CAST(currency_code AS VARCHAR),
       CAST(currency_code_with AS VARCHAR), count(*), min(currency_with_div), max(currency_with_div)
FROM pv WHERE ok AND date_update = CAST(CAST(date_update AS DATE) AS TIMESTAMP) GROUP BY 2, 3, 4
HAVING count(DISTINCT currency_with_div) > 1
UNION ALL
SELECT 'off_midnight', strftime(date_update, '%Y-%m-%d %H:%M:%S'), CAST(currency_code AS VARCHAR),
       CAST(currency_code_with AS VARCHAR), count(*), min(currency_with_div), max(currency_with_div)
FROM pv WHERE ok AND date_update <> CAST(CAST(date_update AS DATE) AS TIMESTAMP) GROUP BY 2, 3, 4"""


def select_target_rates(quotes: DataFrame, target: int = TARGET_CURRENCY) -> DataFrame:
    """Typed quotes into the reporting currency only.  Apply before joining lines to
    rates: filtering after a left join would drop lines that have no rate."""
    return quotes.where(F.col("currency_code_with") == target)
