"""Parsing and validation rules for CSV text fields, as Column expressions.

Every rule is a regular expression or a try_cast, so it runs inside
whole-stage codegen on the executors; no Python touches the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paymart.schemas import AMOUNT_TYPE, RATE_TYPE, TEXT_LIMITS, TRANSACTION_COLUMNS

# Patterns end in \z: $ would also match before a final line break.
# A payment id: a UUID written 8-4-4-4-12 in hex digits of either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
# Account numbers and currency codes: an optional minus sign and digits.
SIGNED_INTEGER_PATTERN = r"^-?[0-9]+\z"
# Rate-file codes: digits only.
DIGITS_PATTERN = r"^[0-9]+\z"
# Amounts: at most 16 integer digits and at most two decimals.
AMOUNT_PATTERN = r"^-?[0-9]{1,16}(\.[0-9]{1,2})?\z"
# Transaction time: date and time, optionally with six fractional digits.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?\z"
# Quote time: as above, or a date alone (midnight).
QUOTE_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?)?\z"
)
# Rates: digits with an optional fraction.
RATE_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"

# Largest rate that fits decimal(12,3) once rounded.
_MAX_RATE = "999999999.999"

BATCH_FILE_MARKER = "transactions_batch"


def is_batch_file(name: Column) -> Column:
    """True for objects whose name marks them as transaction batches (case-sensitive)."""
    return name.contains(BATCH_FILE_MARKER)


def parse_timestamp(text: Column, pattern: str = TIMESTAMP_PATTERN) -> Column:
    """Text in the given layout as timestamp_ntz; null when the layout or the calendar is wrong."""
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_bigint(text: Column, pattern: str = SIGNED_INTEGER_PATTERN) -> Column:
    """Integer text as bigint; null when malformed or outside the bigint range."""
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def parse_amount(text: Column) -> Column:
    """Amount text as decimal(18,2); null when malformed."""
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast(AMOUNT_TYPE))


def parse_rate(text: Column) -> Column:
    """Rate text rounded half up to three places as decimal(12,3); null when malformed or too large."""
    exact = F.when(text.rlike(RATE_PATTERN), text.try_cast("decimal(38,18)"))
    rounded = F.round(exact, 3)
    return F.when(rounded <= F.lit(_MAX_RATE).cast("decimal(12,3)"), rounded.cast(RATE_TYPE))


def _malformed(name: str, c: Column) -> Column | None:
    if name == "operation_id":
        return ~c.rlike(UUID_PATTERN)
    if name in ("account_number_from", "account_number_to", "currency_code"):
        return parse_bigint(c).isNull()
    if name == "amount":
        return ~c.rlike(AMOUNT_PATTERN)
    if name == "transaction_dt":
        return parse_timestamp(c).isNull()
    return None


def line_rule_breaks() -> list[tuple[str, str, Column]]:
    """(column, rule, broken) for every declared constraint of a transaction line.

    Rules: 'null' for a missing field, 'too_long' for text over its byte limit,
    'malformed' for text that does not parse.  A null field breaks only 'null'.
    """
    out = []
    for name in TRANSACTION_COLUMNS:
        c = F.col(name)
        out.append((name, "null", c.isNull()))
        if name in TEXT_LIMITS:
            out.append((name, "too_long", c.isNotNull() & (F.octet_length(c) > TEXT_LIMITS[name])))
        malformed = _malformed(name, c)
        if malformed is not None:
            out.append((name, "malformed", c.isNotNull() & malformed))
    return out


def broken_columns() -> Column:
    """Sorted names of the columns of a line that break any rule; empty for a valid line."""
    per_column = {}
    for name, _rule, broken in line_rule_breaks():
        per_column[name] = broken if name not in per_column else (per_column[name] | broken)
    # TRANSACTION_COLUMNS sorted by name gives the sorted reason list directly.
    # No lambda here: Spark would interpret the rules inside its argument for every line instead of compiling them.
    flags = [F.when(per_column[n], F.lit(n)).otherwise("") for n in sorted(per_column)]
    return F.array_remove(F.array(*flags), "")


def is_valid_line() -> Column:
    """True when every field of a transaction line meets its declared constraint."""
    ok = F.lit(True)
    for _name, _rule, broken in line_rule_breaks():
        ok = ok & ~broken
    return ok


def typed_line_columns(checked: bool = True) -> list[Column]:
    """The nine staged columns typed as the staging table declares, plus business_date.

    checked=True is for lines already known to be valid: the layout checks
    have passed, so plain casts suffice and the regular expressions are not
    evaluated a second time.  checked=False types any line, null where a
    field does not parse.
    """
    if checked:
        ts = F.col("transaction_dt").try_cast("timestamp_ntz")
        ints = {c: F.col(c).try_cast("bigint") for c in ("account_number_from", "account_number_to", "currency_code")}
        amount = F.col("amount").try_cast(AMOUNT_TYPE)
    else:
        ts = parse_timestamp(F.col("transaction_dt"))
        ints = {c: parse_bigint(F.col(c)) for c in ("account_number_from", "account_number_to", "currency_code")}
        amount = parse_amount(F.col("amount"))
    return [
        F.col("operation_id"),
        ints["account_number_from"].alias("account_number_from"),
        ints["account_number_to"].alias("account_number_to"),
        ints["currency_code"].alias("currency_code"),
        F.col("country"),
        F.col("status"),
        F.col("transaction_type"),
        amount.alias("amount"),
        ts.alias("transaction_dt"),
        ts.cast("date").alias("business_date"),
    ]


def normalised_status(c: Column) -> Column:
    """Status compared without case or outer blanks."""
    return F.lower(F.trim(c))


def normalised_id(c: Column) -> Column:
    """Payment ids compare case-insensitively; shown in lower case."""
    return F.lower(c)


def conform_schema(df, schema):
    """Pick the schema's columns by name and cast each to its declared type.

    Casts follow the session's ANSI setting (on by default in Spark 4): a
    value that does not fit its type raises instead of turning into null.
    A column missing from df is an error.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def with_business_date(df, ts_col: str = "transaction_dt", pattern: str = TIMESTAMP_PATTERN):
    """df with ts_col parsed from text to timestamp_ntz (null when not a real time) and
    business_date, its calendar day.  Date-only text parses as midnight where the
    pattern allows it."""
    ts = parse_timestamp(F.col(ts_col), pattern)
    return df.withColumn(ts_col, ts).withColumn("business_date", ts.cast("date"))


def ntz_literal(value) -> Column:
    """A timestamp_ntz literal for a naive datetime (or date, at midnight).

    Built from text, so neither the Python process's nor the session's time
    zone can shift it (a plain datetime literal is a zoned timestamp).
    """
    import datetime as _dt

    if not isinstance(value, _dt.datetime):
        value = _dt.datetime.combine(value, _dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp_ntz, from its date and clock fields.

    timestamp_diff converts through the session time zone, where a clock
    change makes an hour vanish or repeat.
    """
    clock = F.hour(ts) * 3600 + F.minute(ts) * 60
    micros = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
    return (F.unix_date(ts.cast("date")).cast("bigint") * 86_400 + clock) * 1_000_000 + micros
