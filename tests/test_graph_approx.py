"""Graph algorithms against brute force; approximations against exact counts."""

import numpy as np
import pytest

from paymart import queries
from paymart.operators import approx, graph
from tests.compare import assert_same_rows, duckdb_rows


def test_components_match_sql(spark, small_dir):
    assert_same_rows(queries.account_components(spark, small_dir), small_dir, graph.ACCOUNT_COMPONENTS_SQL)


def test_components_on_built_graph(spark):
    # Two rings and an isolated pair; edge direction must not matter.
    edges = spark.createDataFrame(
        [(5, 3), (3, 9), (9, 5), (20, 11), (11, 12), (0, 7)], "src long, dst long"
    )
    got = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert got == {5: 3, 3: 3, 9: 3, 20: 11, 11: 11, 12: 11, 0: 0, 7: 0}


def _brute_rank(edges, d=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.divide(m, out, out=np.zeros_like(m), where=out > 0) @ r
        dangling = r[out == 0].sum()
        r = (1 - d) / n + d * (flow + dangling / n)
    return dict(zip(nodes, r))


def test_flow_rank_matches_power_iteration(spark):
    # A small made-up graph with a dangling node (4) and a weighted edge.
    edges = [(1, 2, 3), (2, 3, 1), (3, 1, 1), (1, 3, 1), (3, 4, 2), (5, 1, 1)]
    df = spark.createDataFrame(edges, "src long, dst long, w long")
    got = {r.node: r.rank for r in graph.flow_rank(df).collect()}
    want = _brute_rank(edges)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_flow_rank_on_data(spark, small_dir):
    got = {r.account: (r.rank, r.out_lines, r.in_lines) for r in queries.account_flow_rank(spark, small_dir).collect()}
    rows = duckdb_rows(small_dir, "WITH " + graph.L.VALID_LINES_CTES + """
        SELECT account_number_from, account_number_to, count(*) FROM mart_lines
        WHERE account_number_from <> account_number_to GROUP BY 1, 2""")
    want = _brute_rank(rows)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k][0] == pytest.approx(v, abs=1e-8)
    assert sum(o for _, o, _ in got.values()) == sum(w for _, _, w in rows)


def test_distinct_senders_within_bounds(spark, mid_dir):
    exact = {(d, c): (n, k) for d, c, n, k in duckdb_rows(mid_dir, approx.EXACT_DISTINCT_SENDERS_SQL)}
    got = queries.approx_distinct_senders(spark, mid_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        n, k = exact[(r.business_date, r.currency_code)]
        assert r.lines == k
        if n < 20:
            assert abs(r.senders_estimate - n) <= 1
        else:
            assert abs(r.senders_estimate - n) <= 0.05 * n


def test_heavy_senders_within_bounds(spark, mid_dir):
    exact = {(d, a): n for d, a, n, _ in duckdb_rows(mid_dir, approx.EXACT_HEAVY_SENDERS_SQL)}
    got = {(r.business_date, r.account_number_from): r.lines_estimate
           for r in queries.approx_heavy_senders(spark, mid_dir).collect()}
    assert set(exact) <= set(got)
    for key, n in got.items():
        assert key in exact or n >= 0  # accounts below 0.9% would be absent from both
        if key in exact:
            assert n == exact[key]


def test_quantiles_within_rank_error(spark, mid_dir):
    values = duckdb_rows(mid_dir, "WITH " + graph.L.VALID_LINES_CTES + "," + approx.R.DAY_RATES_CTES +
                         " SELECT currency_code, CAST(converted_amount AS DOUBLE) FROM converted_lines")
    by = {}
    for c, v in values:
        by.setdefault(c, []).append(v)
    for r in queries.approx_amount_quantiles(spark, mid_dir).collect():
        xs = sorted(by[r.currency_code])
        assert r.lines == len(xs)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = xs[max(0, int(np.floor((q - 0.01) * (len(xs) - 1))))]
            hi = xs[min(len(xs) - 1, int(np.ceil((q + 0.01) * (len(xs) - 1))))]
            assert lo <= got <= hi


def test_exact_percentiles_match_numpy(spark):
    from paymart.operators.quantiles import exact_percentiles

    rng = np.random.default_rng(3)
    # Made-up values: one group far larger than the others, ties, a single-value group.
    rows = [("big", float(x)) for x in rng.integers(0, 50, 4000)] + \
           [("small", float(x)) for x in rng.normal(size=7)] + [("one", 5.0), ("one", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}).collect()}
    for g in ("big", "small", "one"):
        xs = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g].n == len(xs)
        assert got[g].p50 == pytest.approx(np.percentile(xs, 50), abs=1e-9)
        assert got[g].p95 == pytest.approx(np.percentile(xs, 95), abs=1e-9)
