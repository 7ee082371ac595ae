"""The object store and its batch files: headers, re-deliveries, late arrivals,
and line quality before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions import parsing
from paymart.operators import lines as L
from paymart.operators import rates as R
from paymart.schemas import TRANSACTION_COLUMNS

# Upper bound of listed objects to broadcast into a join with batch lines.
LISTING_BROADCAST_LIMIT = 5_000_000


def batch_objects_only(listing: DataFrame) -> DataFrame:
    return listing.where(parsing.is_batch_file(F.col("object_key")))


def batch_header_drift(listing: DataFrame) -> DataFrame:
    """Batch files whose header is missing or differs from the declared column order."""
    declared = F.array(*[F.lit(c) for c in TRANSACTION_COLUMNS])
    header = F.split(F.col("header"), ",", -1)
    missing = F.when(
        F.col("header").isNull(), declared
    ).otherwise(F.filter(declared, lambda c: ~F.array_contains(header, c)))
    extra = F.when(F.col("header").isNull(), F.array().cast("array<string>")).otherwise(
        F.filter(header, lambda c: ~F.array_contains(declared, c))
    )
    shared_in_header = F.filter(header, lambda c: F.array_contains(declared, c))
    shared_in_declared = F.filter(declared, lambda c: F.array_contains(header, c))
    reordered = F.coalesce(shared_in_header != shared_in_declared, F.lit(False))
    return (
        batch_objects_only(listing)
        .where(F.col("header").isNull() | (header != declared))
        .select("object_key", "header", missing.alias("missing"), extra.alias("extra"), reordered.alias("reordered"))
    )


BATCH_HEADER_DRIFT_SQL = """WITH
d AS (SELECT ['operation_id','account_number_from','account_number_to','currency_code','country','status',
              'transaction_type','amount','transaction_dt'] AS dl),
o AS (SELECT object_key, header, string_split(header, ',') AS h, dl FROM batch_objects, d
      WHERE contains(object_key, 'transactions_batch'))
SELECT object_key, header,
       CASE WHEN header IS NULL THEN dl ELSE list_filter(dl, lambda x: NOT list_contains(h, x)) END,
       CASE WHEN header IS NULL THEN [] ELSE list_filter(h, lambda x: NOT list_contains(dl, x)) END,
       coalesce(list_filter(h, lambda x: list_contains(dl, x)) <> list_filter(dl, lambda x: list_contains(h, x)), false)
FROM o WHERE header IS NULL OR h <> dl"""


def redelivered_batches(listing: DataFrame) -> DataFrame:
    """Groups of batch files with equal content hash and size, i.e. re-deliveries."""
    first = F.min(F.struct(F.col("last_modified"), F.col("object_key")))
    return (
        batch_objects_only(listing)
        .groupBy("etag", "size_bytes")
        .agg(
            first.alias("_first"),
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_list("object_key")).alias("keys"),
            F.min("last_modified").alias("first_landed"),
            F.max("last_modified").alias("last_landed"),
        )
        .where(F.col("copies") >= 2)
        .select(F.col("_first.object_key").alias("first_key"), "copies", "keys",
                F.col("first_landed").cast("timestamp_ntz").alias("first_landed"),
                F.col("last_landed").cast("timestamp_ntz").alias("last_landed"))
    )


REDELIVERED_BATCHES_SQL = """
SELECT arg_min(object_key, (last_modified, object_key)), count(*), list_sort(list(object_key)),
       min(last_modified), max(last_modified)
FROM batch_objects WHERE contains(object_key, 'transactions_batch')
GROUP BY etag, size_bytes HAVING count(*) >= 2"""


def _with_landing(raw_lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Batch lines with a parseable time, their business day and their file's landing time."""
    ts = parsing.parse_timestamp(F.col("transaction_dt"))
    lines = (
        L.batch_lines(raw_lines)
        .select("batch_file", ts.alias("ts"))
        .where(F.col("ts").isNotNull())
        .withColumn("business_date", F.col("ts").cast("date"))
    )
    landing = listing.select(F.col("object_key").alias("batch_file"),
                             F.col("last_modified").cast("timestamp_ntz").alias("landed"))
    return lines.join(R.bounded_broadcast(landing, LISTING_BROADCAST_LIMIT), "batch_file", "left")


def late_arrival_report(raw_lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Per day: lines arriving after the day's scheduled load (next day, 01:00) and the delay."""
    lines = _with_landing(raw_lines, listing)
    deadline = F.col("business_date").cast("timestamp_ntz") + F.expr("INTERVAL 25 HOURS")
    agg = lines.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("landed") > deadline, 1)).alias("late_lines"),
        F.max("landed").alias("last_landed"),
    )
    day_end = F.date_add("business_date", 1).cast("timestamp_ntz")
    delay_days = F.floor((parsing.epoch_micros(F.col("last_landed")) - parsing.epoch_micros(day_end)) / F.lit(86_400_000_000))
    return agg.select(
        "business_date", "lines", "late_lines", "last_landed",
        F.greatest(delay_days, F.lit(0)).cast("int").alias("max_delay_days"),
        (F.col("late_lines") > 0).alias("needs_reload"),
    )


_LANDED_CTE = """WITH
b AS (SELECT batch_file,
             CASE WHEN regexp_full_match(transaction_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{6})?')
                  THEN try_cast(transaction_dt AS TIMESTAMP) END AS ts, operation_id
      FROM txn_batch_rows WHERE contains(batch_file, 'transactions_batch')),
l AS (SELECT b.*, CAST(ts AS DATE) AS d, o.last_modified AS landed
      FROM b LEFT JOIN batch_objects o ON o.object_key = b.batch_file WHERE ts IS NOT NULL)"""

LATE_ARRIVAL_REPORT_SQL = _LANDED_CTE + """
SELECT d, count(*), count(*) FILTER (WHERE landed > d + INTERVAL 25 HOUR), max(landed),
       CAST(greatest(floor((epoch_us(max(landed)) - epoch_us(d + INTERVAL 1 DAY)) / 86400000000), 0) AS INTEGER),
       count(*) FILTER (WHERE landed > d + INTERVAL 25 HOUR) > 0
FROM l GROUP BY d"""


def staged_row_counts(raw_lines: DataFrame, raw_quotes: DataFrame) -> DataFrame:
    """Per table and day: lines the loader would stage, and how many of them are invalid."""
    ts = parsing.parse_timestamp(F.col("transaction_dt"))
    tx = (
        L.batch_lines(raw_lines)
        .select(ts.cast("date").alias("business_date"), (~parsing.is_valid_line()).alias("_bad"))
        .where(F.col("business_date").isNotNull())
        .groupBy("business_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("_bad"), 1)).alias("invalid_rows"))
        .select(F.lit("transactions").alias("table_name"), "business_date", "rows", "invalid_rows")
    )
    q = (
        R.parsed_quotes(raw_quotes)
        .select(F.col("date_update").cast("date").alias("business_date"), (~F.col("is_valid")).alias("_bad"))
        .where(F.col("business_date").isNotNull())
        .groupBy("business_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("_bad"), 1)).alias("invalid_rows"))
        .select(F.lit("currencies").alias("table_name"), "business_date", "rows", "invalid_rows")
    )
    return tx.unionByName(q)


STAGED_ROW_COUNTS_SQL = "WITH " + L.VALID_LINES_CTES + "," + R.DAY_RATES_CTES + """,
bl AS (SELECT b.*, CAST(CASE WHEN regexp_full_match(b.transaction_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{6})?')
                   THEN try_cast(b.transaction_dt AS TIMESTAMP) END AS DATE) AS d FROM batch_lines b),
vl AS (SELECT CAST(transaction_dt AS DATE) AS d, count(*) AS n FROM valid_lines GROUP BY 1),
tx AS (SELECT 'transactions' AS t, bl.d, count(*) AS n FROM bl WHERE d IS NOT NULL GROUP BY 2),
pq AS (SELECT CAST(date_update AS DATE) AS d,
              date_update IS NOT NULL AND currency_code IS NOT NULL AND currency_code_with IS NOT NULL
              AND currency_with_div IS NOT NULL AS ok FROM parsed_quotes)
SELECT 'transactions', tx.d, tx.n, tx.n - coalesce(vl.n, 0) FROM tx LEFT JOIN vl USING (d)
UNION ALL
SELECT 'currencies', d, count(*), count(*) FILTER (WHERE NOT ok) FROM pq WHERE d IS NOT NULL GROUP BY d"""


def constraint_violation_report(raw_lines: DataFrame) -> DataFrame:
    """Per day, column and rule: batch lines breaking a declared constraint.

    Each line emits one row per broken rule only (an explode of a filtered
    array), so valid lines add nothing to the shuffle.
    """
    breaks = F.filter(
        F.array(*[
            F.when(broken, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
            for col, rule, broken in parsing.line_rule_breaks()
        ]),
        lambda x: x.isNotNull(),
    )
    ts = parsing.parse_timestamp(F.col("transaction_dt"))
    return (
        L.batch_lines(raw_lines)
        .select(ts.cast("date").alias("business_date"), F.explode(breaks).alias("b"))
        .groupBy("business_date", F.col("b.column_name").alias("column_name"), F.col("b.rule").alias("rule"))
        .agg(F.count(F.lit(1)).alias("violations"))
    )


def _violations_sql() -> str:
    uuid = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
    ts = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{6})?"
    checks = []
    for c in TRANSACTION_COLUMNS:
        checks.append((c, "null", f"{c} IS NULL"))
    for c, n in (("country", 20), ("status", 20), ("transaction_type", 30)):
        checks.append((c, "too_long", f"strlen({c}) > {n}"))
    checks.append(("operation_id", "malformed", f"NOT regexp_full_match(operation_id, '{uuid}')"))
    for c in ("account_number_from", "account_number_to", "currency_code"):
        checks.append((c, "malformed", f"NOT (regexp_full_match({c}, '-?[0-9]+') AND try_cast({c} AS BIGINT) IS NOT NULL)"))
    checks.append(("amount", "malformed", "NOT regexp_full_match(amount, '-?[0-9]{1,16}(\\.[0-9]{1,2})?')"))
    checks.append(("transaction_dt", "malformed",
                   f"NOT (regexp_full_match(transaction_dt, '{ts}') AND try_cast(transaction_dt AS TIMESTAMP) IS NOT NULL)"))
    day = (f"CAST(CASE WHEN regexp_full_match(transaction_dt, '{ts}') THEN try_cast(transaction_dt AS TIMESTAMP) END AS DATE)")
    parts = [
        f"SELECT {day} AS d, '{c}' AS c, '{r}' AS r FROM txn_batch_rows "
        f"WHERE contains(batch_file, 'transactions_batch') AND ({c} IS NOT NULL OR '{r}' = 'null') AND coalesce({cond}, false)"
        for c, r, cond in checks
    ]
    return "SELECT d, c, r, count(*) FROM (" + " UNION ALL ".join(parts) + ") GROUP BY 1, 2, 3"


CONSTRAINT_VIOLATION_REPORT_SQL = _violations_sql()


def split_lines(raw_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed lines with business_date, rejected lines as written with reasons).

    Both come from one pass over the batch lines; staged plus rejected rows
    equal all batch lines.
    """
    return split_checked(L.with_problems(raw_lines))


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """split_lines for lines that already have their reasons."""
    valid = checked.where(F.size("reasons") == 0).select(*parsing.typed_line_columns())
    rejected = checked.where(F.size("reasons") > 0).select(*TRANSACTION_COLUMNS, "batch_file", "reasons")
    return valid, rejected


QUARANTINE_INVALID_LINES_SQL = "WITH " + L.VALID_LINES_CTES + """,
flags AS (
  SELECT *, list_filter([
    CASE WHEN account_number_from IS NULL OR NOT (regexp_full_match(account_number_from, '-?[0-9]+') AND try_cast(account_number_from AS BIGINT) IS NOT NULL) THEN 'account_number_from' END,
    CASE WHEN account_number_to IS NULL OR NOT (regexp_full_match(account_number_to, '-?[0-9]+') AND try_cast(account_number_to AS BIGINT) IS NOT NULL) THEN 'account_number_to' END,
    CASE WHEN amount IS NULL OR NOT regexp_full_match(amount, '-?[0-9]{1,16}(\\.[0-9]{1,2})?') THEN 'amount' END,
    CASE WHEN country IS NULL OR strlen(country) > 20 THEN 'country' END,
    CASE WHEN currency_code IS NULL OR NOT (regexp_full_match(currency_code, '-?[0-9]+') AND try_cast(currency_code AS BIGINT) IS NOT NULL) THEN 'currency_code' END,
    CASE WHEN operation_id IS NULL OR NOT regexp_full_match(operation_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'operation_id' END,
    CASE WHEN status IS NULL OR strlen(status) > 20 THEN 'status' END,
    CASE WHEN transaction_dt IS NULL OR NOT (regexp_full_match(transaction_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{6})?') AND try_cast(transaction_dt AS TIMESTAMP) IS NOT NULL) THEN 'transaction_dt' END,
    CASE WHEN transaction_type IS NULL OR strlen(transaction_type) > 30 THEN 'transaction_type' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM batch_lines
)
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type,
       amount, transaction_dt, batch_file, reasons
FROM flags WHERE len(reasons) > 0"""


def check_constraints(raw_lines: DataFrame) -> DataFrame:
    """(column_name, rule, violations) over all batch lines: the declared constraints a
    load would enforce, counted instead of enforced; an empty result means clean input."""
    report = constraint_violation_report(raw_lines)
    return report.groupBy("column_name", "rule").agg(F.sum("violations").alias("violations"))


_LINE_KEY = ("operation_id", "account_number_from", "account_number_to", "currency_code", "country", "status",
             "transaction_type", "amount", "transaction_dt")


def mart_day_completeness(staged: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Per business day, staged lines against the valid lines now in the store.

    Equal lines are counted on each side in one aggregate, repeats included; a
    day is to be recomputed when a line that the mart counts is missing or extra.
    """

    def counted(rows: DataFrame, stored: int) -> DataFrame:
        return rows.select(
            F.lower("operation_id").alias("operation_id"), *_LINE_KEY[1:],
            F.lit(stored).cast("bigint").alias("stored"), F.lit(1 - stored).cast("bigint").alias("staged"),
        )

    each = counted(L.valid_lines(raw_lines), 1).unionByName(counted(staged, 0)).groupBy(*_LINE_KEY).agg(
        F.sum("stored").alias("stored"), F.sum("staged").alias("staged")
    )
    lacking = F.col("stored") - F.col("staged")
    in_mart = (F.col("account_number_from") >= 0) & (F.col("account_number_to") >= 0)
    return each.groupBy(F.col("transaction_dt").cast("date").alias("business_date")).agg(
        F.sum("staged").alias("staged_lines"), F.sum("stored").alias("store_lines"),
        F.sum(F.greatest(lacking, F.lit(0))).alias("missing_lines"), F.sum(F.greatest(-lacking, F.lit(0))).alias("extra_lines"),
        F.bool_or((lacking != 0) & in_mart).alias("recompute"),
    )


# Staged lines against lines in the store per day, in DuckDB SQL.
MART_DAY_COMPLETENESS_SQL = "WITH " + L.VALID_LINES_CTES + """,
a AS (SELECT lower(operation_id) AS id, * EXCLUDE (operation_id, business_date, batch_file), count(*) AS n FROM valid_lines GROUP BY ALL),
b AS (SELECT lower(operation_id) AS id, * EXCLUDE (operation_id), count(*) AS m FROM staging_prior GROUP BY ALL),
both_sides AS (
  SELECT transaction_dt, account_number_from >= 0 AND account_number_to >= 0 AS counts, coalesce(n, 0) AS n, coalesce(m, 0) AS m
  FROM a FULL JOIN b USING (id, account_number_from, account_number_to, currency_code, country, status, transaction_type, amount, transaction_dt)
)
SELECT CAST(transaction_dt AS DATE) AS business_date, CAST(sum(m) AS BIGINT) AS staged_lines, CAST(sum(n) AS BIGINT) AS store_lines,
       CAST(sum(greatest(n - m, 0)) AS BIGINT) AS missing_lines, CAST(sum(greatest(m - n, 0)) AS BIGINT) AS extra_lines,
       bool_or(n <> m AND counts) AS recompute
FROM both_sides GROUP BY 1"""
