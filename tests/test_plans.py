"""Physical plans: broadcasts, pushed filters, partition pruning, no Python in the hot path."""

import datetime as dt

from paymart import queries
from paymart.operators import metrics
from paymart.plans import staging
from paymart.sources import scratch, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_broadcasts_rates_and_stays_in_the_jvm(spark, small_dir):
    plan = _plan(queries.global_metrics(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_day_range_reaches_the_scan(spark, small_dir, capsys):
    lines, quotes = tables.batch_rows(spark, small_dir), tables.rate_quotes(spark, small_dir)
    df = metrics.global_metrics(lines, quotes, dt.date(2022, 10, 3), dt.date(2022, 10, 9))
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(transaction_dt,2022-10-03)" in plan
    assert "LessThan(transaction_dt,2022-10-10)" in plan


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(queries.top_senders_daily(spark, small_dir))
    assert "WindowGroupLimit" in plan
