"""The payment graph: accounts as nodes, sender -> receiver lines as edges.

Both algorithms iterate joins and aggregates over edge and node DataFrames.
Edges are deduplicated (and weighted) before the loop, so a hot account
contributes one edge per partner rather than one per line.  Lineage is cut
with reliable checkpoints in the session's shared checkpoint folder, so an
iteration lost with an executor is recomputed from the last checkpoint.
"""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.operators import lines as L
from paymart.sources import scratch

log = logging.getLogger(__name__)


def _edges(raw_lines: DataFrame) -> DataFrame:
    return L.mart_lines(raw_lines).select(
        F.col("account_number_from").alias("src"), F.col("account_number_to").alias("dst")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node id of each connected component of edges (src, dst), directions ignored.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest node it knows, then its smaller ones.  Links turn
    into stars around the smallest node in about log(nodes) rounds.  Minima are
    aggregated before the shuffle and a hub's links meet its minimum in a join
    that Spark can split, so no task needs all nodes of a component.
    """
    spark = edges.sparkSession
    scratch.checkpoint_root(spark)
    # An edge with one end missing is a node by itself.
    pairs = edges.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("to")).distinct().checkpoint()
    nodes = pairs.select(F.explode(F.array("node", "to")).alias("node")).where("node IS NOT NULL").distinct()
    links = pairs.where("node != to")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        low = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.join(low, "node").where("to > node").select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()
        low = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(low, "node").where("to != low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        links = small.unionByName(low.select("node", F.col("low").alias("to"))).distinct().checkpoint()
        seen = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()
        log.info("components: %d links", seen[0])
        if seen == state:
            break
        state = seen
    return nodes.join(links, "node", "left").select("node", F.coalesce("to", "node").alias("component"))


def account_components(raw_lines: DataFrame) -> DataFrame:
    """Every account with the smallest account of its component and the component's size."""
    comp = connected_components(_edges(raw_lines))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("account"), "component", "component_size")


ACCOUNT_COMPONENTS_SQL = "WITH RECURSIVE " + L.VALID_LINES_CTES + """,
e AS (SELECT DISTINCT account_number_from AS a, account_number_to AS b FROM mart_lines
      UNION SELECT DISTINCT account_number_to, account_number_from FROM mart_lines),
nodes AS (SELECT DISTINCT a AS n FROM e),
reach(n, r) AS (SELECT n, n FROM nodes UNION SELECT reach.n, e.b FROM reach JOIN e ON e.a = reach.r),
comp AS (SELECT n, min(r) AS c FROM reach GROUP BY n)
SELECT n, c, count(*) OVER (PARTITION BY c) FROM comp"""


def _shares(edges: DataFrame) -> DataFrame:
    """(src, dst, p): the share of src's lines that go to dst, kept together and in order by src until unpersisted."""
    spark = edges.sparkSession
    out_w = edges.groupBy("src").agg(F.sum("w").alias("w_out"))
    norm = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("w_out")).alias("p")).checkpoint()
    # As many partitions as a join makes, so that only ranks move to meet the edges.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return norm.repartition(parts, "src").sortWithinPartitions("src").persist()


def _received(shares: DataFrame, ranks: DataFrame) -> DataFrame:
    """(dst, c): the rank that reaches each node over its incoming edges."""
    return shares.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy("dst").agg(
        F.sum(F.col("p") * F.col("rank")).alias("c")
    )


def flow_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank over weighted directed edges (src, dst, w); dangling rank spreads uniformly.

    r(b) = (1 - d)/N + d * (sum_a r(a) w(a,b) / W(a) + sum over dangling a of r(a) / N).
    Iterates until the L1 change is below tol; it shrinks by the damping, below 1, in every step.
    """
    spark = edges.sparkSession
    scratch.checkpoint_root(spark)
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    shares = _shares(edges)
    has_out = shares.select(F.col("src").alias("node"), F.lit(True).alias("has_out")).distinct()
    ranks = (
        nodes.join(has_out, "node", "left")
        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank"))
        .checkpoint()
    )
    for it in itertools.count():
        dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
        contrib = _received(shares, ranks)
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.join(contrib.withColumnRenamed("dst", "node"), "node", "left").select(
            "node", "has_out", F.col("rank").alias("old"),
            (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"),
        ).checkpoint()
        delta = new.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks = new.drop("old")
        log.info("flow rank iteration %d: L1 change %.3g", it, delta)
        if delta < tol:
            break
    shares.unpersist()
    return ranks.select("node", "rank")


def account_flow_rank(raw_lines: DataFrame) -> DataFrame:
    """Accounts ranked by where payment flows converge, with line counts in and out."""
    lines = _edges(raw_lines).where(F.col("src") != F.col("dst"))
    w = lines.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))
    ranks = flow_rank(w)
    outs = w.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("out_lines"))
    ins = w.groupBy(F.col("dst").alias("node")).agg(F.sum("w").alias("in_lines"))
    return ranks.join(outs, "node", "left").join(ins, "node", "left").select(
        F.col("node").alias("account"), "rank",
        F.coalesce("out_lines", F.lit(0)).cast("bigint").alias("out_lines"),
        F.coalesce("in_lines", F.lit(0)).cast("bigint").alias("in_lines"),
    )
