"""Named reports and jobs, each a function of (spark, tables_dir).

tables_dir is a folder with the raw tables (see paymart.sources.tables).
Date parameters default to the whole history, so every report covers all the
data it is given.  Each function returns a DataFrame and leaves executing it
to the caller.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.operators import accounts, approx, batches, graph, ledger, metrics, payments, rates, turnover
from paymart.operators import lines as lines_mod
from paymart.plans import periods, staging
from paymart.sources import scratch, tables
from paymart.sources import store as S


def _lines_quotes(spark, tables_dir):
    return tables.batch_rows(spark, tables_dir), tables.rate_quotes(spark, tables_dir)


def global_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily per-currency mart over every business day in the data."""
    return metrics.global_metrics(*_lines_quotes(spark, tables_dir))


def converted_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mart-eligible line with its day rate and converted amount."""
    return turnover.converted_transactions(*_lines_quotes(spark, tables_dir))


def monthly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart's measures per calendar month and currency."""
    return turnover.monthly_metrics(*_lines_quotes(spark, tables_dir))


def gross_and_net_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive, negative and net converted amounts per day and currency."""
    return turnover.gross_and_net_turnover(*_lines_quotes(spark, tables_dir))


def status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and turnover per day, currency and status."""
    return turnover.status_breakdown(*_lines_quotes(spark, tables_dir))


def transaction_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, payments and turnover per day and transaction type."""
    return turnover.transaction_type_mix(*_lines_quotes(spark, tables_dir))


def country_currency_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turnover and senders per country and currency over the whole history."""
    return turnover.country_currency_turnover(*_lines_quotes(spark, tables_dir))


def hourly_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and turnover per hour and currency."""
    return turnover.hourly_turnover(*_lines_quotes(spark, tables_dir))


def excluded_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines left out of the mart for a negative account."""
    return turnover.excluded_lines_report(*_lines_quotes(spark, tables_dir))


def rate_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days and currencies whose amounts pass unconverted for want of a midnight rate."""
    return turnover.rate_coverage_gaps(*_lines_quotes(spark, tables_dir))


def asof_rate_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart converted at the latest rate of the last eight days."""
    return turnover.asof_rate_metrics(*_lines_quotes(spark, tables_dir))


def turnover_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart turnover against the previous day and the trailing seven-day mean."""
    return turnover.turnover_day_over_day(global_metrics(spark, tables_dir))


def currency_turnover_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source currency's share of the day's turnover."""
    return turnover.currency_turnover_share(*_lines_quotes(spark, tables_dir))


def settled_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turnover of completed payments, each once, beside the mart's figures."""
    return ledger.settled_turnover(*_lines_quotes(spark, tables_dir))


def account_daily_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's daily movements and running position per currency."""
    return ledger.account_daily_positions(tables.batch_rows(spark, tables_dir))


def mart_day_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lines against lines now in the store, per day."""
    return batches.mart_day_completeness(tables.staging_prior(spark, tables_dir), tables.batch_rows(spark, tables_dir))


def sender_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender and day: lines, payments, currencies and turnover."""
    return accounts.sender_daily_activity(*_lines_quotes(spark, tables_dir))


def receiver_daily_inflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receiver and day: incoming lines, senders and inflow."""
    return accounts.receiver_daily_inflow(*_lines_quotes(spark, tables_dir))


def top_senders_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten senders with the largest turnover on each day."""
    return accounts.top_senders_daily(*_lines_quotes(spark, tables_dir))


def top_account_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred sender-receiver pairs with the largest turnover over the whole history."""
    return accounts.top_account_pairs(*_lines_quotes(spark, tables_dir))


def round_trip_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account pairs paying each other on the same day."""
    return accounts.round_trip_transfers(*_lines_quotes(spark, tables_dir))


def first_seen_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, senders and first-time senders."""
    return accounts.first_seen_senders(tables.batch_rows(spark, tables_dir))


def rolling_active_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and currency, distinct senders over the last seven days."""
    return accounts.rolling_active_senders(tables.batch_rows(spark, tables_dir))


def weekly_sender_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly sender cohorts and their activity in later weeks."""
    return accounts.weekly_sender_retention(tables.batch_rows(spark, tables_dir))


def sender_burst_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Senders making 20 or more lines within ten minutes."""
    return accounts.sender_burst_alerts(tables.batch_rows(spark, tables_dir))


def operation_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest known state of every payment."""
    return payments.operation_current_state(tables.batch_rows(spark, tables_dir))


def duplicate_operation_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment ids on more than one batch line."""
    return payments.duplicate_operation_ids(tables.batch_rows(spark, tables_dir))


def operation_field_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments whose lines disagree on amount, currency or accounts."""
    return payments.operation_field_conflicts(tables.batch_rows(spark, tables_dir))


def settlement_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from a payment's first line to its final status, per day and type."""
    return payments.settlement_latency(tables.batch_rows(spark, tables_dir))


def failure_rate_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of final payments that failed or were blocked, per day and type."""
    return payments.failure_rate_by_type(tables.batch_rows(spark, tables_dir))


def batch_header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch files whose header differs from the declared column order."""
    return batches.batch_header_drift(tables.batch_objects(spark, tables_dir))


def redelivered_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch files delivered more than once under different names."""
    return batches.redelivered_batches(tables.batch_objects(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, lines that arrived after the day's scheduled load."""
    return batches.late_arrival_report(tables.batch_rows(spark, tables_dir), tables.batch_objects(spark, tables_dir))


def staged_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and day, lines a load would stage and how many are invalid."""
    return batches.staged_row_counts(*_lines_quotes(spark, tables_dir))


def constraint_violation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, column and rule, batch lines breaking a declared constraint."""
    return batches.constraint_violation_report(tables.batch_rows(spark, tables_dir))


def daily_target_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate into the reporting currency applied per day and currency."""
    return rates.daily_target_rates(tables.rate_quotes(spark, tables_dir))


def rate_day_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of each currency's applied rate."""
    return rates.rate_day_changes(tables.rate_quotes(spark, tables_dir))


def cross_rate_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct cross quotes that deviate from the rate implied through the reporting currency."""
    return rates.cross_rate_consistency(tables.rate_quotes(spark, tables_dir))


def rate_quote_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid, repeated, conflicting and off-midnight rate quotes."""
    return rates.rate_quote_anomalies(tables.rate_quotes(spark, tables_dir))


# Parameters of the single-day jobs when run as named reports: a business day
# inside the history whose quotes and lines are all valid, and the run date
# that processes it.
DEFAULT_DAY = dt.date(2022, 10, 11)
DEFAULT_RUN_DATE = DEFAULT_DAY + dt.timedelta(days=1)
# Landing-time cutoff of the incremental refresh report.
DEFAULT_CUTOFF = dt.datetime(2022, 11, 20, 0, 0, 0)


def _store(spark: SparkSession, name: str) -> S.Store:
    return S.Store(scratch.new_work_dir(spark, name))


def quarantine_invalid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every valid line and return the rejected ones with their reasons."""
    store = _store(spark, "quarantine")
    staging.quarantine_lines(tables.batch_rows(spark, tables_dir), store)
    return spark.read.parquet(store.quarantine)


def load_rates_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load DEFAULT_DAY's quotes into an empty staging store; the staged rows of that day."""
    store = _store(spark, "load-rates")
    try:
        staging.load_rates_day(spark, tables.rate_quotes(spark, tables_dir), store, DEFAULT_DAY)
    except staging.LoadError:
        pass  # the day is refused and staging stays as it was (empty here)
    return S.read_currencies(spark, store).where(F.col("business_date") == F.lit(DEFAULT_DAY)).drop("business_date")


def load_transactions_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load DEFAULT_DAY's lines into an empty staging store; the staged rows of that day."""
    store = _store(spark, "load-transactions")
    try:
        staging.load_transactions_day(spark, tables.batch_rows(spark, tables_dir), store, DEFAULT_DAY)
    except staging.LoadError:
        pass  # the day is refused and staging stays as it was (empty here)
    return S.read_transactions(spark, store).where(F.col("business_date") == F.lit(DEFAULT_DAY))


def load_staging_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scheduled import of DEFAULT_DAY into an empty store; the loader's report."""
    store = _store(spark, "load-staging")
    try:
        results = staging.load_staging_day(spark, *_lines_quotes(spark, tables_dir), store, DEFAULT_DAY)
    except staging.LoadError:
        results = []
    return staging.results_frame(spark, results)


def delete_staged_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every valid line, delete DEFAULT_DAY, and return the staging table."""
    store = _store(spark, "delete-day")
    staging.stage_all_valid(*_lines_quotes(spark, tables_dir), store)
    staging.delete_staged_day(spark, store, DEFAULT_DAY)
    return S.read_transactions(spark, store)


def append_batch_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every valid line, append them all again, and return the staging table."""
    store = _store(spark, "append")
    raw = tables.batch_rows(spark, tables_dir)
    staging.append_lines(raw, store)
    staging.append_lines(raw, store)
    return S.read_transactions(spark, store)


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs above leave behind, over views of the raw
# tables; used as independent checks of the Spark jobs.

_D = f"DATE '{DEFAULT_DAY.isoformat()}'"
_ALL_CTES = "WITH " + lines_mod.VALID_LINES_CTES + "," + rates.DAY_RATES_CTES


def _upsert_sql(fresh_where: str, extra_ctes: str = "") -> str:
    return _ALL_CTES + extra_ctes + """,
fresh AS (""" + metrics._mart_select_sql("business_date", fresh_where) + """)
SELECT * FROM mart_prior m WHERE NOT EXISTS (
  SELECT 1 FROM fresh f WHERE f.date_update = m.date_update AND f.currency_from = m.currency_from)
UNION ALL SELECT * FROM fresh"""


# Per-day validity of quotes and lines, as the loaders decide it.
_DAY_STATUS_CTES = """,
bad_times AS (
  SELECT (SELECT count(*) FROM parsed_quotes WHERE date_update_text IS NOT NULL AND date_update IS NULL) AS q,
         (SELECT count(*) FROM batch_lines WHERE transaction_dt IS NOT NULL AND NOT (
            regexp_full_match(transaction_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{6})?')
            AND try_cast(transaction_dt AS TIMESTAMP) IS NOT NULL)) AS t
),
quote_days AS (
  SELECT CAST(date_update AS DATE) AS d,
         bool_and(date_update IS NOT NULL AND currency_code IS NOT NULL AND currency_code_with IS NOT NULL
                  AND currency_with_div IS NOT NULL) AS ok
  FROM parsed_quotes WHERE date_update IS NOT NULL GROUP BY 1
),
line_days AS (
  SELECT CAST(try_cast(transaction_dt AS TIMESTAMP) AS DATE) AS d, count(*) AS n
  FROM batch_lines
  WHERE regexp_full_match(transaction_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{6})?')
    AND try_cast(transaction_dt AS TIMESTAMP) IS NOT NULL
  GROUP BY 1
),
valid_days AS (SELECT d, count(*) AS n FROM (SELECT CAST(transaction_dt AS DATE) AS d FROM valid_lines) GROUP BY 1),
good_days AS (
  SELECT l.d FROM line_days l LEFT JOIN valid_days v USING (d) LEFT JOIN quote_days q USING (d), bad_times b
  WHERE l.n = coalesce(v.n, 0) AND coalesce(q.ok, true) AND b.q = 0 AND b.t = 0
)"""

_QUOTES_OK = f"(SELECT q = 0 FROM bad_times) AND coalesce((SELECT ok FROM quote_days WHERE d = {_D}), true)"
_LINES_OK = (f"(SELECT t = 0 FROM bad_times) AND (SELECT coalesce(max(n), 0) FROM line_days WHERE d = {_D}) = "
             f"(SELECT coalesce(max(n), 0) FROM valid_days WHERE d = {_D})")

LOAD_RATES_DAY_SQL = _ALL_CTES + _DAY_STATUS_CTES + f"""
SELECT date_update, currency_code, currency_code_with, currency_with_div FROM parsed_quotes
WHERE CAST(date_update AS DATE) = {_D} AND {_QUOTES_OK}"""

LOAD_TRANSACTIONS_DAY_SQL = _ALL_CTES + _DAY_STATUS_CTES + f"""
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type,
       amount, transaction_dt, business_date FROM valid_lines WHERE business_date = {_D} AND {_LINES_OK}"""

LOAD_STAGING_DAY_SQL = _ALL_CTES + _DAY_STATUS_CTES + f"""
SELECT 'currencies', {_D}, count(*), CASE WHEN count(*) > 0 THEN 'replaced' ELSE 'unchanged' END
FROM parsed_quotes WHERE CAST(date_update AS DATE) = {_D}
HAVING {_QUOTES_OK} AND {_LINES_OK}
UNION ALL
SELECT 'transactions', {_D}, count(*), CASE WHEN count(*) > 0 THEN 'replaced' ELSE 'unchanged' END
FROM valid_lines WHERE business_date = {_D}
HAVING {_QUOTES_OK} AND {_LINES_OK}"""

DELETE_STAGED_DAY_SQL = "WITH " + lines_mod.VALID_LINES_CTES + f"""
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type,
       amount, transaction_dt, business_date FROM valid_lines WHERE business_date <> {_D}"""

APPEND_BATCH_LINES_SQL = "WITH " + lines_mod.VALID_LINES_CTES + """,
v AS (SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type,
             amount, transaction_dt, business_date FROM valid_lines)
SELECT * FROM v UNION ALL SELECT * FROM v"""

REFRESH_MART_SQL = _upsert_sql(f"business_date = {_D}")

BACKFILL_RANGE_SQL = _upsert_sql("business_date IN (SELECT d FROM good_days)", _DAY_STATUS_CTES)

DAILY_SCHEDULED_RUN_SQL = _upsert_sql(f"business_date = {_D} AND {_D} IN (SELECT d FROM good_days)",
                                      _DAY_STATUS_CTES)

INCREMENTAL_MART_REFRESH_SQL = _upsert_sql(
    "business_date IN (SELECT DISTINCT v.business_date FROM valid_lines v JOIN batch_objects o "
    f"ON o.object_key = v.batch_file WHERE o.last_modified > TIMESTAMP '{DEFAULT_CUTOFF.isoformat(sep=' ')}')"
)


def approx_distinct_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct senders per day and currency."""
    return approx.approx_distinct_senders(tables.batch_rows(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate converted-amount quantiles per currency over the whole history."""
    return approx.approx_amount_quantiles(*_lines_quotes(spark, tables_dir))


def approx_heavy_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, senders making at least one percent of the day's lines."""
    return approx.approx_heavy_senders(tables.batch_rows(spark, tables_dir))


def account_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the payment graph."""
    return graph.account_components(tables.batch_rows(spark, tables_dir))


def account_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts ranked by a damped random walk over payment flows."""
    return graph.account_flow_rank(tables.batch_rows(spark, tables_dir))


def update_period_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, seven-day and monthly measures after two runs: one over the files landed up to
    DEFAULT_CUTOFF, one over the files landed since."""
    lines, quotes = _lines_quotes(spark, tables_dir)
    state = scratch.new_work_dir(spark, "periods")
    landed = F.col("last_modified").cast("timestamp_ntz") > F.lit(DEFAULT_CUTOFF.isoformat(sep=" ")).cast("timestamp_ntz")
    late = tables.batch_objects(spark, tables_dir).where(landed).select(F.col("object_key").alias("batch_file"))
    late = rates.bounded_broadcast(late, batches.LISTING_BROADCAST_LIMIT)
    periods.save_lines(lines.join(late, "batch_file", "left_anti"), state, "first")
    periods.save_lines(lines.join(late, "batch_file", "left_semi"), state, "second")
    return periods.period_metrics(spark, state, quotes)


def mart_restatement_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mart figure as it stood after each date on which lines of its day landed."""
    return metrics.mart_restatement_history(*_lines_quotes(spark, tables_dir), tables.batch_objects(spark, tables_dir))


_REPAIR_TIME = "CASE WHEN regexp_full_match(transaction_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{6})?') THEN try_cast(transaction_dt AS TIMESTAMP) END"

# What a repair reports, from both sides' lines counted by value.
REPAIR_CHANGED_DAYS_SQL = batches.MART_DAY_COMPLETENESS_SQL.replace("WITH ", "WITH completeness AS (WITH ", 1) + f"""),
lines AS (SELECT {_REPAIR_TIME} AS t, transaction_dt FROM txn_batch_rows WHERE contains(batch_file, 'transactions_batch')),
bad AS (SELECT count(*) > 0 AS times FROM lines WHERE t IS NULL AND transaction_dt IS NOT NULL),
store AS (SELECT CAST(t AS DATE) AS d, count(*) AS n FROM lines WHERE t IS NOT NULL GROUP BY 1),
mart AS (SELECT date_update AS d, count(*) AS keys FROM ({metrics.GLOBAL_METRICS_SQL}) AS g(date_update, a, b, c, e, f) GROUP BY 1),
days AS (
  SELECT coalesce(c.business_date, s.d) AS d, coalesce(staged_lines, 0) AS before, coalesce(store_lines, 0) AS now,
         CASE WHEN s.d IS NULL THEN 'kept' WHEN times OR n <> coalesce(store_lines, 0) THEN 'refused'
              WHEN missing_lines + extra_lines = 0 THEN 'unchanged' ELSE 'replaced' END AS outcome
  FROM completeness c FULL JOIN store s ON s.d = c.business_date, bad
)
SELECT d, outcome, before, CASE WHEN outcome = 'replaced' THEN now ELSE before END,
       CASE WHEN outcome = 'replaced' THEN coalesce(keys, 0) ELSE 0 END
FROM days LEFT JOIN mart USING (d)"""


LOAD_DAY_COLUMNS_SQL = _ALL_CTES + _DAY_STATUS_CTES + f"""
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type,
       amount, transaction_dt FROM valid_lines WHERE business_date = {_D} AND {_LINES_OK}"""

WRITE_STAGING_LAYOUT_SQL = "WITH " + lines_mod.VALID_LINES_CTES + """
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type,
       amount, transaction_dt, business_date FROM valid_lines"""

BUILD_PROJECTIONS_SQL = "WITH " + rates.DAY_RATES_CTES + """
SELECT date_update, currency_code, currency_code_with, currency_with_div FROM valid_quotes"""


def payment_status_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and type, payments reaching each status and those still open."""
    return payments.payment_status_funnel(tables.batch_rows(spark, tables_dir))


def sender_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how concentrated eligible lines are on few senders."""
    return accounts.sender_concentration(tables.batch_rows(spark, tables_dir))
