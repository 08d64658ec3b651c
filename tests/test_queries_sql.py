"""Every named query with a DuckDB statement returns exactly that statement's rows.

Run on the correctness folder and on the odd copy, which adds NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from casequeue import queries
from casequeue.operators import analytics, investigate, quality, queueing, reports, rules
from casequeue.sources import feed_sql

from row_checks import assert_same_rows

STATEMENTS = {
    "outgoing_payments": rules.OUTGOING_PAYMENTS_SQL,
    "payment_day_buckets": rules.PAYMENT_DAY_BUCKETS_SQL,
    "drain_ratios": rules.DRAIN_RATIOS_SQL,
    "reason_codes": rules.REASON_CODES_SQL,
    "balance_signals": rules.BALANCE_SIGNALS_SQL,
    "signal_day_rollup": rules.SIGNAL_DAY_ROLLUP_SQL,
    "balance_cases": rules.BALANCE_CASES_SQL,
    "velocity_alerts": rules.VELOCITY_ALERTS_SQL,
    "peak_velocity": rules.PEAK_VELOCITY_SQL,
    "priority_scores": queueing.PRIORITY_SCORES_SQL,
    "case_day_ranks": queueing.CASE_DAY_RANKS_SQL,
    "daily_queue": queueing.DAILY_QUEUE_SQL,
    "reason_texts": queueing.REASON_TEXTS_SQL,
    "case_signals": queueing.CASE_SIGNALS_SQL,
    "case_max_signals": queueing.CASE_MAX_SIGNALS_SQL,
    "case_evidence_choice": queueing.CASE_EVIDENCE_CHOICE_SQL,
    "enriched_queue": queueing.ENRICHED_QUEUE_SQL,
    "queued_cases_without_signals": queueing.QUEUED_CASES_WITHOUT_SIGNALS_SQL,
    "evidence_reason_disagreement": queueing.EVIDENCE_REASON_DISAGREEMENT_SQL,
    "signal_breakdown": reports.SIGNAL_BREAKDOWN_SQL,
    "stage_counts": reports.STAGE_COUNTS_SQL,
    "queue_summary": reports.QUEUE_SUMMARY_SQL,
    "duplicate_cases": reports.DUPLICATE_CASES_SQL,
    "top_velocity": reports.TOP_VELOCITY_SQL,
    "top_cases": reports.TOP_CASES_SQL,
    "top_queue": reports.TOP_QUEUE_SQL,
    "latest_enriched": reports.LATEST_ENRICHED_SQL,
    "queue_day_profile": reports.QUEUE_DAY_PROFILE_SQL,
    "case_lookup": investigate.CASE_LOOKUP_SQL,
    "account_window": investigate.ACCOUNT_WINDOW_SQL,
    "case_evidence": investigate.CASE_EVIDENCE_SQL,
    "case_context": investigate.CASE_CONTEXT_SQL,
    "investigate_batch_cases": investigate.INVESTIGATE_BATCH_CASES_SQL,
    "investigate_batch_evidence": investigate.INVESTIGATE_BATCH_EVIDENCE_SQL,
    "investigate_batch_context": investigate.INVESTIGATE_BATCH_CONTEXT_SQL,
    "review_request_resolution": investigate.REVIEW_REQUEST_RESOLUTION_SQL,
    "payment_quality_report": quality.PAYMENT_QUALITY_REPORT_SQL,
    "nonstandard_types": quality.NONSTANDARD_TYPES_SQL,
    "duplicate_payment_audit": quality.DUPLICATE_PAYMENT_AUDIT_SQL,
    "late_arrival_report": quality.LATE_ARRIVAL_REPORT_SQL,
    "approx_top_counterparties": analytics.APPROX_TOP_COUNTERPARTIES_SQL,
    "counterparty_novelty": analytics.COUNTERPARTY_NOVELTY_SQL,
    "novel_counterparty_days": analytics.NOVEL_COUNTERPARTY_DAYS_SQL,
    "hit_rate_at_k": analytics.HIT_RATE_AT_K_SQL,
    "precision_at_k": analytics.PRECISION_AT_K_SQL,
    "case_threshold_sweep": analytics.CASE_THRESHOLD_SWEEP_SQL,
    "large_amount_calibration": analytics.LARGE_AMOUNT_CALIBRATION_SQL,
    "account_case_history": analytics.ACCOUNT_CASE_HISTORY_SQL,
    "rule_overlap_accounts": analytics.RULE_OVERLAP_ACCOUNTS_SQL,
    "late_arrival_queue_impact": analytics.LATE_ARRIVAL_QUEUE_IMPACT_SQL,
    "novelty_cases": analytics.NOVELTY_CASES_SQL,
    "analyst_request_summary": investigate.ANALYST_REQUEST_SUMMARY_SQL,
    "header_normalization": feed_sql.HEADER_NORMALIZATION_SQL,
    "feed_row_ids": feed_sql.FEED_ROW_IDS_SQL,
}


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_statement(spark, request, which, name):
    root = request.getfixturevalue(which)
    assert_same_rows(getattr(queries, name)(spark, root), STATEMENTS[name], root)
