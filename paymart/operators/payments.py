"""Payment-level views: one payment has one line per status change.

Every view here is an aggregate keyed by the lower-cased payment id, with
partial aggregation before the shuffle; the latest line of a payment is taken
with max over an ordered struct rather than a window, so no payment's lines
need to be sorted together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions import parsing
from paymart.operators import lines as L
from paymart.schemas import FINAL_STATUSES, TRANSACTION_COLUMNS

_CTES = "WITH " + L.VALID_LINES_CTES + "\n"


def status_rank(status) -> F.Column:
    """Order of statuses at equal times: final ones win over in_progress, which wins over queued."""
    return F.when(status.isin(*FINAL_STATUSES), 2).when(status == "in_progress", 1).otherwise(0)


def current_state(raw_lines: DataFrame, first: F.Column | None = None) -> DataFrame:
    """Latest known state of every payment among valid raw lines; see payment_states."""
    valid = L.valid_lines(raw_lines)
    return payment_states(valid.withColumn("operation_id", parsing.normalised_id(F.col("operation_id"))), first)


def payment_states(lines: DataFrame, first: F.Column | None = None) -> DataFrame:
    """Latest known state of every payment, plus first_dt and the final line's type, from typed lines
    with lower-case ids.

    The latest line has the greatest transaction_dt; ties go to the higher
    status rank, then the greater status text, amount, currency and accounts.
    With first, an expression over the lines, its least value for each payment is
    the last column, found in the same pass.
    """
    more = [] if first is None else [first.alias("first")]
    valid = lines.select(
        "operation_id", parsing.normalised_status(F.col("status")).alias("status"),
        "transaction_dt", "currency_code", "amount", "account_number_from", "account_number_to",
        "transaction_type", *more,
    )
    latest = F.max(
        F.struct(
            F.col("transaction_dt"), status_rank(F.col("status")).alias("rank"), F.col("status"),
            F.col("amount"), F.col("currency_code"), F.col("account_number_from"),
            F.col("account_number_to"), F.col("transaction_type"),
        )
    )
    agg = valid.groupBy("operation_id").agg(
        latest.alias("_last"), F.count(F.lit(1)).alias("lines"), F.min("transaction_dt").alias("first_dt"),
        *[F.min("first").alias("first") for _ in more],
    )
    return agg.select(
        "operation_id",
        F.col("_last.status").alias("status"),
        F.col("_last.transaction_dt").alias("transaction_dt"),
        F.col("_last.currency_code").alias("currency_code"),
        F.col("_last.amount").alias("amount"),
        F.col("_last.account_number_from").alias("account_number_from"),
        F.col("_last.account_number_to").alias("account_number_to"),
        "lines",
        F.col("_last.status").isin(*FINAL_STATUSES).alias("is_final"),
        "first_dt",
        F.col("_last.transaction_type").alias("transaction_type"),
        *["first" for _ in more],
    )


STATE_COLUMNS = ("operation_id", "status", "transaction_dt", "currency_code", "amount",
                 "account_number_from", "account_number_to", "lines", "is_final")


def operation_current_state(raw_lines: DataFrame) -> DataFrame:
    return current_state(raw_lines).select(*STATE_COLUMNS)


STATE_CTE = """,
norm AS (
  SELECT lower(operation_id) AS id, lower(trim(status, ' ')) AS st, transaction_dt, currency_code, amount,
         account_number_from, account_number_to, transaction_type
  FROM valid_lines
),
ranked AS (
  SELECT *, CASE WHEN st IN ('done', 'failed', 'blocked', 'chargeback') THEN 2 WHEN st = 'in_progress' THEN 1 ELSE 0 END AS rk,
         row_number() OVER (PARTITION BY id ORDER BY transaction_dt DESC,
           CASE WHEN st IN ('done', 'failed', 'blocked', 'chargeback') THEN 2 WHEN st = 'in_progress' THEN 1 ELSE 0 END DESC,
           st DESC, amount DESC, currency_code DESC, account_number_from DESC, account_number_to DESC,
           transaction_type DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS lines,
         min(transaction_dt) OVER (PARTITION BY id) AS first_dt
  FROM norm
),
state AS (
  SELECT id AS operation_id, st AS status, transaction_dt, currency_code, amount, account_number_from,
         account_number_to, lines, st IN ('done', 'failed', 'blocked', 'chargeback') AS is_final, first_dt,
         transaction_type
  FROM ranked WHERE rn = 1
)"""

OPERATION_CURRENT_STATE_SQL = _CTES.rstrip() + STATE_CTE + """
SELECT operation_id, status, transaction_dt, currency_code, amount, account_number_from, account_number_to,
       lines, is_final FROM state"""


def payment_state_history(lines: DataFrame) -> DataFrame:
    """Every payment's states in time order, each with the time that it began and the next one's beginning.

    Takes typed lines with lower-case ids.  Of lines at one time, the state is
    the one that operation_current_state would show.  Only a payment's own lines
    meet in a task; if the table is bucketed by payment, they already do.
    """
    status = parsing.normalised_status(F.col("status"))
    at_times = lines.groupBy("operation_id", "transaction_dt").agg(F.max(F.struct(status_rank(status), status.alias("status"))).alias("_last"))
    payment = Window.partitionBy("operation_id").orderBy("transaction_dt")
    states = at_times.select("operation_id", "transaction_dt", "_last.status").withColumn("_before", F.lag("status").over(payment))
    begun = states.where(~F.col("status").eqNullSafe(F.col("_before")))
    return begun.select(
        "operation_id", F.row_number().over(payment).alias("step"), "status", F.col("transaction_dt").alias("valid_from"),
        F.lead("transaction_dt").over(payment).alias("valid_to"),
    )


# The same intervals by window functions over all valid lines.
PAYMENT_STATE_HISTORY_SQL = _CTES.rstrip() + """,
moments AS (
  SELECT lower(operation_id) AS id, transaction_dt AS t, lower(trim(status, ' ')) AS st FROM valid_lines
  QUALIFY row_number() OVER (PARTITION BY lower(operation_id), transaction_dt ORDER BY
    CASE WHEN st IN ('done', 'failed', 'blocked', 'chargeback') THEN 2 WHEN st = 'in_progress' THEN 1 ELSE 0 END DESC, st DESC) = 1
),
begun AS (SELECT * FROM moments QUALIFY st IS DISTINCT FROM lag(st) OVER (PARTITION BY id ORDER BY t))
SELECT id, CAST(row_number() OVER w AS INTEGER), st, t, lead(t) OVER w FROM begun WINDOW w AS (PARTITION BY id ORDER BY t)"""


def duplicate_operation_ids(raw_lines: DataFrame) -> DataFrame:
    """Payment ids on more than one batch line: lines, exact repeats, statuses, files, time span.

    Lines move once, by payment, and all is counted there.  Of several distinct
    counts Spark would copy every line for each, so files are counted as a set.
    """
    rows = L.batch_lines(raw_lines).where(F.col("operation_id").rlike(parsing.UUID_PATTERN))
    rows = rows.withColumn("operation_id", parsing.normalised_id(F.col("operation_id")))
    ts = parsing.parse_timestamp(F.col("transaction_dt"))
    agg = rows.repartition("operation_id").groupBy("operation_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.struct(*[F.col(c) for c in TRANSACTION_COLUMNS])).alias("_distinct"),
        F.array_sort(F.collect_set(parsing.normalised_status(F.col("status")))).alias("statuses"),
        F.size(F.collect_set("batch_file")).cast("bigint").alias("files"),
        F.min(ts).alias("first_dt"),
        F.max(ts).alias("last_dt"),
    )
    return agg.where(F.col("lines") >= 2).select(
        "operation_id", "lines", (F.col("lines") - F.col("_distinct")).alias("exact_repeats"),
        "statuses", "files", "first_dt", "last_dt",
    )


DUPLICATE_OPERATION_IDS_SQL = """WITH
b AS (
  SELECT lower(operation_id) AS id, account_number_from, account_number_to, currency_code, country, status,
         transaction_type, amount, transaction_dt, batch_file,
         CASE WHEN regexp_full_match(transaction_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{6})?')
              THEN try_cast(transaction_dt AS TIMESTAMP) END AS ts
  FROM txn_batch_rows
  WHERE contains(batch_file, 'transactions_batch')
    AND regexp_full_match(operation_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
)
SELECT id, count(*),
       count(*) - count(DISTINCT (id, account_number_from, account_number_to, currency_code, country, status,
                                  transaction_type, amount, transaction_dt)),
       coalesce(list_sort(list_distinct(list(lower(trim(status, ' '))) FILTER (WHERE status IS NOT NULL))), []),
       count(DISTINCT batch_file), min(ts), max(ts)
FROM b GROUP BY id HAVING count(*) >= 2"""


def operation_field_conflicts(raw_lines: DataFrame) -> DataFrame:
    """Payments whose lines disagree on amount, currency or accounts."""
    fields = ("account_number_from", "account_number_to", "amount", "currency_code")
    valid = L.valid_lines(raw_lines).withColumn("operation_id", parsing.normalised_id(F.col("operation_id")))
    agg = valid.groupBy("operation_id").agg(
        F.count(F.lit(1)).alias("lines"),
        *[(F.min(c) != F.max(c)).alias(f"_{c}") for c in fields],
    )
    conflicting = F.filter(F.array(*[F.when(F.col(f"_{c}"), F.lit(c)) for c in fields]), lambda x: x.isNotNull())
    return (
        agg.select("operation_id", conflicting.alias("conflicting"), "lines")
        .where(F.size("conflicting") > 0)
    )


OPERATION_FIELD_CONFLICTS_SQL = _CTES.rstrip() + """,
agg AS (
  SELECT lower(operation_id) AS id, count(*) AS lines,
         min(account_number_from) <> max(account_number_from) AS a,
         min(account_number_to) <> max(account_number_to) AS b,
         min(amount) <> max(amount) AS c,
         min(currency_code) <> max(currency_code) AS d
  FROM valid_lines GROUP BY 1
)
SELECT id, list_filter([CASE WHEN a THEN 'account_number_from' END, CASE WHEN b THEN 'account_number_to' END,
                        CASE WHEN c THEN 'amount' END, CASE WHEN d THEN 'currency_code' END], lambda x: x IS NOT NULL),
       lines
FROM agg WHERE a OR b OR c OR d"""


def settlement_latency(raw_lines: DataFrame) -> DataFrame:
    """Per first day and transaction type: median, 95th percentile and maximum seconds
    from a payment's first line to its final status (exact, linear interpolation).

    Percentiles come from a distributed sort (operators.quantiles), so a large
    (day, type) group is never gathered in one task.
    """
    from paymart.operators.quantiles import exact_percentiles

    final = current_state(raw_lines).where("is_final")
    latency = (parsing.epoch_micros(F.col("transaction_dt")) - parsing.epoch_micros(F.col("first_dt"))) / F.lit(1_000_000.0)
    lat = final.select(F.col("first_dt").cast("date").alias("business_date"), "transaction_type",
                       latency.alias("latency"))
    keys = ["business_date", "transaction_type"]
    # The maximum is the percentile at 1.0, read from the same sorted values.
    pct = exact_percentiles(lat, keys, "latency", {"p50_seconds": 0.5, "p95_seconds": 0.95, "max_seconds": 1.0})
    return pct.select(*keys, F.col("n").alias("payments"), "p50_seconds", "p95_seconds", "max_seconds")


SETTLEMENT_LATENCY_SQL = _CTES.rstrip() + STATE_CTE + """,
lat AS (SELECT CAST(first_dt AS DATE) AS d, transaction_type,
               CAST(epoch_us(transaction_dt) - epoch_us(first_dt) AS DOUBLE) / 1000000 AS s
        FROM state WHERE is_final)
SELECT d, transaction_type, count(*), quantile_cont(s, 0.5), quantile_cont(s, 0.95), max(s) FROM lat GROUP BY 1, 2"""


def failure_rate_by_type(raw_lines: DataFrame) -> DataFrame:
    """Share of final payments that ended failed or blocked, per day and type of the final line."""
    final = current_state(raw_lines).where("is_final")
    agg = final.groupBy(F.col("transaction_dt").cast("date").alias("business_date"), "transaction_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
        F.count(F.when(F.col("status") == "blocked", 1)).alias("blocked"),
    )
    return agg.withColumn("failure_rate", (F.col("failed") + F.col("blocked")) / F.col("payments"))


FAILURE_RATE_BY_TYPE_SQL = _CTES.rstrip() + STATE_CTE + """,
f AS (SELECT CAST(transaction_dt AS DATE) AS d, transaction_type, count(*) AS n,
             count(*) FILTER (WHERE status = 'failed') AS fa, count(*) FILTER (WHERE status = 'blocked') AS bl
      FROM state WHERE is_final GROUP BY 1, 2)
SELECT d, transaction_type, n, fa, bl, CAST(fa + bl AS DOUBLE) / n FROM f"""


def payment_status_funnel(raw_lines: DataFrame) -> DataFrame:
    """Per day and transaction type of a payment's first line: how many payments reached
    each status, and how many have no final status yet (still open)."""
    valid = L.valid_lines(raw_lines).select(
        parsing.normalised_id(F.col("operation_id")).alias("id"),
        parsing.normalised_status(F.col("status")).alias("status"),
        "transaction_dt", "transaction_type",
    )
    statuses = ("queued", "in_progress") + FINAL_STATUSES
    per_payment = valid.groupBy("id").agg(
        F.min(F.struct("transaction_dt", "transaction_type")).alias("first"),
        *[F.max((F.col("status") == s).cast("int")).alias(s) for s in statuses],
    )
    final = F.greatest(*[F.col(s) for s in FINAL_STATUSES])
    return per_payment.groupBy(
        F.col("first.transaction_dt").cast("date").alias("business_date"),
        F.col("first.transaction_type").alias("transaction_type"),
    ).agg(
        F.count(F.lit(1)).alias("payments"),
        *[F.sum(s).cast("bigint").alias(s) for s in statuses],
        F.count(F.when(final == 0, 1)).alias("open"),
    )


PAYMENT_STATUS_FUNNEL_SQL = _CTES.rstrip() + """,
p AS (SELECT lower(operation_id) AS id, min(transaction_dt) AS t0,
             arg_min(transaction_type, (transaction_dt, transaction_type)) AS ty,
             max(CASE WHEN lower(trim(status, ' ')) = 'queued' THEN 1 ELSE 0 END) AS q,
             max(CASE WHEN lower(trim(status, ' ')) = 'in_progress' THEN 1 ELSE 0 END) AS ip,
             max(CASE WHEN lower(trim(status, ' ')) = 'done' THEN 1 ELSE 0 END) AS dn,
             max(CASE WHEN lower(trim(status, ' ')) = 'failed' THEN 1 ELSE 0 END) AS fl,
             max(CASE WHEN lower(trim(status, ' ')) = 'blocked' THEN 1 ELSE 0 END) AS bl,
             max(CASE WHEN lower(trim(status, ' ')) = 'chargeback' THEN 1 ELSE 0 END) AS cb
      FROM valid_lines GROUP BY 1)
SELECT CAST(t0 AS DATE), ty, count(*), sum(q), sum(ip), sum(dn), sum(fl), sum(bl), sum(cb),
       count(*) FILTER (WHERE greatest(dn, fl, bl, cb) = 0)
FROM p GROUP BY 1, 2"""
