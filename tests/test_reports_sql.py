"""Each report against its DuckDB statement, on the mid-size and the odd tables."""

import pytest

from paymart import queries
from paymart.operators import accounts, batches, ledger, metrics, payments, rates, turnover
from tests.compare import assert_same_rows

CASES = {
    "global_metrics": (queries.global_metrics, metrics.GLOBAL_METRICS_SQL),
    "converted_transactions": (queries.converted_transactions, turnover.CONVERTED_TRANSACTIONS_SQL),
    "monthly_metrics": (queries.monthly_metrics, turnover.MONTHLY_METRICS_SQL),
    "gross_and_net_turnover": (queries.gross_and_net_turnover, turnover.GROSS_AND_NET_TURNOVER_SQL),
    "status_breakdown": (queries.status_breakdown, turnover.STATUS_BREAKDOWN_SQL),
    "transaction_type_mix": (queries.transaction_type_mix, turnover.TRANSACTION_TYPE_MIX_SQL),
    "country_currency_turnover": (queries.country_currency_turnover, turnover.COUNTRY_CURRENCY_TURNOVER_SQL),
    "hourly_turnover": (queries.hourly_turnover, turnover.HOURLY_TURNOVER_SQL),
    "excluded_lines_report": (queries.excluded_lines_report, turnover.EXCLUDED_LINES_REPORT_SQL),
    "rate_coverage_gaps": (queries.rate_coverage_gaps, turnover.RATE_COVERAGE_GAPS_SQL),
    "asof_rate_metrics": (queries.asof_rate_metrics, turnover.ASOF_RATE_METRICS_SQL),
    "turnover_day_over_day": (queries.turnover_day_over_day, turnover.TURNOVER_DAY_OVER_DAY_SQL),
    "sender_daily_activity": (queries.sender_daily_activity, accounts.SENDER_DAILY_ACTIVITY_SQL),
    "receiver_daily_inflow": (queries.receiver_daily_inflow, accounts.RECEIVER_DAILY_INFLOW_SQL),
    "top_senders_daily": (queries.top_senders_daily, accounts.TOP_SENDERS_DAILY_SQL),
    "top_account_pairs": (queries.top_account_pairs, accounts.TOP_ACCOUNT_PAIRS_SQL),
    "round_trip_transfers": (queries.round_trip_transfers, accounts.ROUND_TRIP_TRANSFERS_SQL),
    "first_seen_senders": (queries.first_seen_senders, accounts.FIRST_SEEN_SENDERS_SQL),
    "rolling_active_senders": (queries.rolling_active_senders, accounts.ROLLING_ACTIVE_SENDERS_SQL),
    "weekly_sender_retention": (queries.weekly_sender_retention, accounts.WEEKLY_SENDER_RETENTION_SQL),
    "sender_burst_alerts": (queries.sender_burst_alerts, accounts.SENDER_BURST_ALERTS_SQL),
    "operation_current_state": (queries.operation_current_state, payments.OPERATION_CURRENT_STATE_SQL),
    "duplicate_operation_ids": (queries.duplicate_operation_ids, payments.DUPLICATE_OPERATION_IDS_SQL),
    "operation_field_conflicts": (queries.operation_field_conflicts, payments.OPERATION_FIELD_CONFLICTS_SQL),
    "settlement_latency": (queries.settlement_latency, payments.SETTLEMENT_LATENCY_SQL),
    "failure_rate_by_type": (queries.failure_rate_by_type, payments.FAILURE_RATE_BY_TYPE_SQL),
    "batch_header_drift": (queries.batch_header_drift, batches.BATCH_HEADER_DRIFT_SQL),
    "redelivered_batches": (queries.redelivered_batches, batches.REDELIVERED_BATCHES_SQL),
    "late_arrival_report": (queries.late_arrival_report, batches.LATE_ARRIVAL_REPORT_SQL),
    "staged_row_counts": (queries.staged_row_counts, batches.STAGED_ROW_COUNTS_SQL),
    "constraint_violation_report": (queries.constraint_violation_report, batches.CONSTRAINT_VIOLATION_REPORT_SQL),
    "daily_target_rates": (queries.daily_target_rates, rates.DAILY_TARGET_RATES_SQL),
    "rate_day_changes": (queries.rate_day_changes, rates.RATE_DAY_CHANGES_SQL),
    "cross_rate_consistency": (queries.cross_rate_consistency, rates.CROSS_RATE_CONSISTENCY_SQL),
    "rate_quote_anomalies": (queries.rate_quote_anomalies, rates.RATE_QUOTE_ANOMALIES_SQL),
    "payment_status_funnel": (queries.payment_status_funnel, payments.PAYMENT_STATUS_FUNNEL_SQL),
    "settled_turnover": (queries.settled_turnover, ledger.SETTLED_TURNOVER_SQL),
    "account_daily_positions": (queries.account_daily_positions, ledger.ACCOUNT_DAILY_POSITIONS_SQL),
    "mart_day_completeness": (queries.mart_day_completeness, batches.MART_DAY_COMPLETENESS_SQL),
    "sender_concentration": (queries.sender_concentration, accounts.SENDER_CONCENTRATION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, mid_dir, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, mid_dir), mid_dir, sql)
