"""Data-quality audits of the landed payments.

Each audit is one scan with a partial aggregate, so it costs the same as a
count however skewed the accounts are.  The audits only report; the rules
keep counting every row as landed.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casequeue.config import OUTGOING_TYPES, STANDARD_TYPES
from casequeue.functions import bucket_start, strip_blanks

# Step 1 is the hour that starts at this instant; step s ends s hours after it.
STEP_ORIGIN = datetime.datetime(2026, 5, 1, tzinfo=datetime.timezone.utc)


def payment_quality_report(payments: DataFrame) -> DataFrame:
    """Per column: NULLs, NaNs, negative values and blank-padded strings, with the table's row count.

    One aggregate over the table computes every count; the per-column rows
    are unpacked from it afterwards.
    """
    structs = []
    for f in payments.schema.fields:
        c = f"`{f.name}`"
        numeric = isinstance(f.dataType, (T.LongType, T.IntegerType, T.DoubleType, T.FloatType))
        is_double = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        nan = f"count_if(isnan({c}))" if is_double else "CAST(0 AS BIGINT)"
        negative = (f"count_if({c} < 0 AND NOT isnan({c}))" if is_double
                    else f"count_if({c} < 0)" if numeric else "CAST(0 AS BIGINT)")
        padded = (f"count_if({c} <> regexp_replace({c}, '^\\\\s+|\\\\s+$', ''))"
                  if isinstance(f.dataType, T.StringType) else "CAST(0 AS BIGINT)")
        structs.append(
            f"named_struct('column_name', '{f.name}', 'row_count', count(1), 'null_count', count_if({c} IS NULL), "
            f"'nan_count', {nan}, 'negative_count', {negative}, 'padded_count', {padded})"
        )
    return payments.agg(F.expr(f"array({', '.join(structs)})").alias("_cols")).select(F.inline("_cols"))


def nonstandard_types(payments: DataFrame) -> DataFrame:
    """Type values outside the five standard codes, with the code they were probably meant as."""
    canonical = F.upper(strip_blanks("type"))
    canonical = F.when(canonical.isin(*STANDARD_TYPES), canonical)
    return (
        payments.where(F.col("type").isNull() | ~F.col("type").isin(*STANDARD_TYPES))
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            "type",
            "row_count",
            canonical.alias("canonical"),
            F.coalesce(canonical.isin(*OUTGOING_TYPES), F.lit(False)).alias("outgoing_lost"),
        )
    )


DUPLICATE_KEY_COLUMNS = [
    "step", "type", "amount", "nameorig", "oldbalanceorg", "newbalanceorig", "namedest",
    "oldbalancedest", "newbalancedest", "isfraud", "isflaggedfraud",
]


def duplicate_payment_audit(payments: DataFrame) -> DataFrame:
    """Payments delivered more than once: equal in every column but row id and load time.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    return (
        payments.groupBy(*DUPLICATE_KEY_COLUMNS)
        .agg(
            F.min("tx_rowid").alias("first_tx_rowid"),
            F.count(F.lit(1)).alias("copies"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("copies") >= 2)
        .select("first_tx_rowid", "copies", "step", "nameorig", "amount", "last_loaded_at")
    )


def late_arrival_report(payments: DataFrame, day_hours: int = 24,
                        origin: datetime.datetime = STEP_ORIGIN) -> DataFrame:
    """Per day, how long after the end of their hour payments land."""
    origin_us = int(origin.timestamp()) * 1_000_000
    hour_us = 3_600_000_000
    lag_us = F.unix_micros("loaded_at") - (F.lit(origin_us) + F.col("step") * F.lit(hour_us))
    return (
        payments.where(F.col("step").isNotNull())
        .select(bucket_start("step", day_hours).alias("day_start_step"), lag_us.alias("_lag"))
        .groupBy("day_start_step")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("_lag") > hour_us).alias("late_1h"),
            F.count_if(F.col("_lag") > 24 * hour_us).alias("late_24h"),
            (F.max("_lag") / F.lit(float(hour_us))).alias("max_lag_hours"),
        )
    )


# DuckDB statements stating the same results over ``payments``.

NONSTANDARD_TYPES_SQL = """
SELECT type, count(*) AS row_count,
       CASE WHEN upper(regexp_replace(type, '^\\s+|\\s+$', '', 'g'))
                 IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')
            THEN upper(regexp_replace(type, '^\\s+|\\s+$', '', 'g')) END AS canonical,
       coalesce(upper(regexp_replace(type, '^\\s+|\\s+$', '', 'g')) IN ('TRANSFER', 'CASH_OUT'), false) AS outgoing_lost
FROM payments
WHERE type IS NULL OR type NOT IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')
GROUP BY type
"""

DUPLICATE_PAYMENT_AUDIT_SQL = """
SELECT min(tx_rowid) AS first_tx_rowid, count(*) AS copies, step, nameorig, amount, max(loaded_at) AS last_loaded_at
FROM payments
GROUP BY step, type, amount, nameorig, oldbalanceorg, newbalanceorig, namedest, oldbalancedest, newbalancedest,
         isfraud, isflaggedfraud
HAVING count(*) >= 2
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH l AS (
  SELECT (step // 24) * 24 AS day_start_step,
         epoch_us(loaded_at) - (epoch_us(TIMESTAMPTZ '2026-05-01 00:00:00+00') + step * 3600000000) AS lag
  FROM payments WHERE step IS NOT NULL)
SELECT day_start_step, count(*) AS row_count, count(*) FILTER (WHERE lag > 3600000000) AS late_1h,
       count(*) FILTER (WHERE lag > 86400000000) AS late_24h, max(lag) / 3600000000.0 AS max_lag_hours
FROM l GROUP BY 1
"""


def _quality_sql() -> str:
    parts = []
    for name, kind in [
        ("tx_rowid", "long"), ("step", "long"), ("type", "string"), ("amount", "double"), ("nameorig", "string"),
        ("oldbalanceorg", "double"), ("newbalanceorig", "double"), ("namedest", "string"),
        ("oldbalancedest", "double"), ("newbalancedest", "double"), ("isfraud", "long"),
        ("isflaggedfraud", "long"), ("loaded_at", "timestamp"),
    ]:
        nan = f"count(*) FILTER (WHERE isnan({name}))" if kind == "double" else "0"
        neg = (f"count(*) FILTER (WHERE {name} < 0 AND NOT isnan({name}))" if kind == "double"
               else f"count(*) FILTER (WHERE {name} < 0)" if kind == "long" else "0")
        pad = (f"count(*) FILTER (WHERE {name} <> regexp_replace({name}, '^\\s+|\\s+$', '', 'g'))"
               if kind == "string" else "0")
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {name} IS NULL) AS null_count, "
            f"CAST({nan} AS BIGINT) AS nan_count, CAST({neg} AS BIGINT) AS negative_count, "
            f"CAST({pad} AS BIGINT) AS padded_count FROM payments"
        )
    return "\nUNION ALL\n".join(parts)


PAYMENT_QUALITY_REPORT_SQL = _quality_sql()
