"""Declared schemas of the review tables.

Column names and order are the tables' public surface; note the source
spelling ``oldbalanceorg`` next to ``newbalanceorig``.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, D, B, TS = T.LongType(), T.StringType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRANSACTIONS = struct(
    ("tx_rowid", L), ("step", L), ("type", S), ("amount", D), ("nameorig", S),
    ("oldbalanceorg", D), ("newbalanceorig", D), ("namedest", S),
    ("oldbalancedest", D), ("newbalancedest", D), ("isfraud", L),
    ("isflaggedfraud", L), ("loaded_at", TS),
)

# Rows loaded from landing CSV files: the payment columns plus the optional
# delivery channel, without a load time.
FEED_TRANSACTIONS = struct(
    ("tx_rowid", L), ("step", L), ("type", S), ("amount", D), ("nameorig", S),
    ("oldbalanceorg", D), ("newbalanceorig", D), ("namedest", S),
    ("oldbalancedest", D), ("newbalancedest", D), ("isfraud", L),
    ("isflaggedfraud", L), ("channel", S),
)

VELOCITY_ALERTS = struct(
    ("subject_entity_id", S), ("start_step", L), ("end_step", L), ("out_tx_count", L),
)

SIGNALS = struct(
    ("tx_rowid", L), ("step", L), ("type", S), ("amount", D),
    ("subject_entity_id", S), ("namedest", S), ("oldbalanceorg", D),
    ("newbalanceorig", D), ("reason_code", S), ("drain_ratio", D),
)

CASES = struct(
    ("subject_entity_id", S), ("start_step", L), ("end_step", L),
    ("signal_count", L), ("total_amount", D), ("max_drain_ratio", D),
    ("impossible_count", L), ("drain_count", L),
)

QUEUE = struct(
    ("subject_entity_id", S), ("day_start_step", L), ("day_end_step", L),
    ("signal_count", L), ("total_amount", D), ("impossible_count", L),
    ("drain_count", L), ("priority_score", D), ("day_rank", L),
)

ENRICHED = struct(
    ("subject_entity_id", S), ("day_start_step", L), ("day_end_step", L),
    ("day_rank", L), ("priority_score", D), ("signal_count", L),
    ("total_amount", D), ("impossible_count", L), ("drain_count", L),
    ("evidence_step", L), ("evidence_type", S), ("evidence_amount", D),
    ("evidence_namedest", S), ("evidence_reason_code", S),
    ("evidence_drain_ratio", D), ("primary_reason_text", S),
)

FEED_LINES = struct(("file_name", S), ("line_no", L), ("line", S))

REVIEW_REQUESTS = struct(
    ("request_id", L), ("requested_at", TS), ("analyst", S),
    ("subject_entity_id", S), ("day_start_step", L), ("note", S),
)

# The six tables a full review run stores, in build order.
REVIEW_TABLES = {
    "transactions": TRANSACTIONS,
    "alerts_velocity_out": VELOCITY_ALERTS,
    "signals_balance_anomaly": SIGNALS,
    "alerts_balance_anomaly": CASES,
    "queue_balance_anomaly": QUEUE,
    "queue_balance_anomaly_enriched": ENRICHED,
}


def conform(df, schema: T.StructType):
    """Select and cast ``df`` to exactly the columns and types of ``schema``.

    Columns that already have their declared type are selected by name, so
    the common case adds no casts to the plan.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    if all(have.get(f.name) == f.dataType for f in schema.fields):
        return df.select(*schema.fieldNames())
    return df.selectExpr(*[
        f"`{f.name}`" if have.get(f.name) == f.dataType else f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in schema.fields
    ])
