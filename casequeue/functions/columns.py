"""Column expressions shared by the rules.

Every function returns a built-in Spark ``Column``, so the expressions stay
inside whole-stage code generation; no row ever visits a Python worker.
Helpers take column names and write their expression as SQL text, which Spark
parses in a single call; building the same tree from ``Column`` objects costs
one round trip to the JVM per node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from casequeue.config import (
    DRAINS_BALANCE,
    IMPOSSIBLE_OLD_BALANCE,
    OTHER,
    OUTGOING_TYPES,
    REASON_TEXT_DRAINS,
    REASON_TEXT_FALLBACK,
    REASON_TEXT_IMPOSSIBLE,
)

# Digits of a payment amount before and after the point; sums have ten more, up to Spark's 38.
MONEY_DIGITS = 28


def _lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ref(name: str) -> str:
    """A column reference in SQL text; ``a.b`` names field ``b`` of struct ``a``."""
    return ".".join(f"`{part}`" for part in name.split("."))


def _clean(name: str) -> str:
    r = _ref(name)
    return f"(CASE WHEN isnan({r}) THEN NULL ELSE {r} END)"


def nan_to_null(c: str) -> Column:
    """NaN becomes NULL; Spark would otherwise treat ``NaN > 0`` as true."""
    return F.expr(_clean(c))


def is_outgoing(type_col: str = "type", types: Sequence[str] = OUTGOING_TYPES) -> Column:
    """Exact, case-sensitive match of the stored type against the outgoing codes."""
    return F.expr(f"{_ref(type_col)} IN ({', '.join(_lit(t) for t in types)})")


def bucket_start(step: str, hours: int) -> Column:
    """First step of the fixed bucket holding ``step``: ``(step div hours) * hours``.

    Integer division truncates toward zero, so buckets are aligned to step 0
    and a negative step lands in a bucket whose bounds exclude it.  Written as
    ``step - step % hours``, which is the same value because ``%`` keeps the
    sign of the dividend.
    """
    h = int(hours)
    r = _ref(step)
    return F.expr(f"(CAST({r} AS BIGINT) - CAST({r} AS BIGINT) % {h})")


def bucket_end(step: str, hours: int) -> Column:
    """Last step, inclusive, of the fixed bucket holding ``step``."""
    h = int(hours)
    r = _ref(step)
    return F.expr(f"(CAST({r} AS BIGINT) - CAST({r} AS BIGINT) % {h} + {h - 1})")


def drain_ratio(amount: str = "amount", balance: str = "oldbalanceorg") -> Column:
    """Share of the prior balance that the payment moves; NULL unless the balance is positive.

    A double division, guarded so that a zero balance never divides.  NaN
    inputs count as NULL.
    """
    a, b = _clean(amount), _clean(balance)
    return F.expr(f"CASE WHEN {b} > 0 AND {a} IS NOT NULL THEN {a} / {b} END")


def reason_code(
    amount: str = "amount",
    balance: str = "oldbalanceorg",
    min_drain_ratio: float = 0.9,
) -> Column:
    """Balance-anomaly reason of one payment, first match wins."""
    ratio = float(min_drain_ratio)
    a, b = _clean(amount), _clean(balance)
    return F.expr(
        f"CASE WHEN {b} = 0 AND {a} > 0 THEN {_lit(IMPOSSIBLE_OLD_BALANCE)} "
        f"WHEN {b} > 0 AND (CASE WHEN {b} > 0 THEN {a} / {b} END) >= CAST({ratio!r} AS DOUBLE) "
        f"THEN {_lit(DRAINS_BALANCE)} "
        f"ELSE {_lit(OTHER)} END"
    )


def exact_money(amount: str, scale: int = 2) -> Column:
    """An amount as a decimal of ``scale`` fraction digits, so sums do not depend on row order.

    An amount of 10^26 or more stops the query rather than being left out.
    """
    return F.expr(f"CAST({_clean(amount)} AS DECIMAL({MONEY_DIGITS}, {int(scale)}))")


def money_sum(amount: str, scale: int = 2) -> Column:
    """Exact decimal sum of amounts (NaN and NULL skipped); convert to double when reported."""
    return F.expr(f"sum(CAST({_clean(amount)} AS DECIMAL({MONEY_DIGITS}, {int(scale)})))")


def priority_score(
    impossible_count: str = "impossible_count",
    total_amount: str = "total_amount",
    signal_count: str = "signal_count",
    impossible_bonus: float = 1000000000.0,
    signal_weight: float = 1000.0,
) -> Column:
    """Severity shown with a queued case: bonus for an impossible balance, plus total, plus weighted count.

    Added left to right in double arithmetic.  It is only displayed; the daily
    rank follows a different order.
    """
    bonus_v, weight_v = float(impossible_bonus), float(signal_weight)
    i, t, n = _ref(impossible_count), _ref(total_amount), _ref(signal_count)
    return F.expr(
        f"((CASE WHEN {i} >= 1 THEN CAST({bonus_v!r} AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) "
        f"+ CAST({t} AS DOUBLE)) + CAST({weight_v!r} AS DOUBLE) * CAST({n} AS DOUBLE)"
    )


def primary_reason_text(
    impossible_count: str = "impossible_count",
    drain_count: str = "drain_count",
    min_drains: int = 2,
) -> Column:
    """Plain-language reason of a case, chosen from its counts."""
    return F.expr(
        f"CASE WHEN {_ref(impossible_count)} >= 1 THEN {_lit(REASON_TEXT_IMPOSSIBLE)} "
        f"WHEN {_ref(drain_count)} >= {int(min_drains)} THEN {_lit(REASON_TEXT_DRAINS)} "
        f"ELSE {_lit(REASON_TEXT_FALLBACK)} END"
    )


def strip_blanks(c: str) -> Column:
    """Remove surrounding white space, as a typed form value is cleaned."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def day_rank_order(prefix_impossible: str = "impossible_count") -> list[Column]:
    """Review order within a day: impossible cases first, then total, then count, then account."""
    return [
        F.expr(f"{_ref(prefix_impossible)} >= 1").desc(),
        F.col("total_amount").desc(),
        F.col("signal_count").desc(),
        F.col("subject_entity_id").asc_nulls_first(),
    ]
