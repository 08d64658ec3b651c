"""Named queries over a folder of landed tables.

Each function takes a Spark session and the folder holding ``payments``,
``payment_feed`` and ``review_requests`` (as Parquet), builds its result
from the operators in :mod:`casequeue.operators`, and returns it as a lazy
DataFrame.  They are what a scheduler or an analyst calls; jobs that also
store tables are in :mod:`casequeue.plans`.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casequeue import schemas
from casequeue.config import DEFAULT_PARAMS, ReviewParams
from casequeue.functions import strip_blanks
from casequeue.operators import analytics, baseline, investigate, quality, queueing, reports, rings, rules, stability
from casequeue.plans import incremental, jobs
from casequeue.sources import feed
from casequeue.sources import tables as store
from casequeue.session import new_work_dir
from casequeue.sources.payments import read_payment_feed, read_payments, read_review_requests


class _Review:
    """The review chain over one folder, shared by the queries below.

    Each stage is built on first use only: building a DataFrame runs Spark's
    analysis, so a query pays only for the stages it reads.
    """

    def __init__(self, spark: SparkSession, root: str, params: ReviewParams = DEFAULT_PARAMS):
        self.spark, self.root, self.params = spark, root, params

    @cached_property
    def payments(self) -> DataFrame:
        return read_payments(self.spark, self.root)

    @cached_property
    def signals(self) -> DataFrame:
        return rules.balance_signals(self.payments, self.params)

    @cached_property
    def rollup_exact(self) -> DataFrame:
        return rules.signal_rollup_exact(self.signals, self.params)

    @cached_property
    def cases(self) -> DataFrame:
        return rules.balance_cases(self.signals, self.params)

    @cached_property
    def queue(self) -> DataFrame:
        return queueing.daily_queue(self.cases, self.params)

    @cached_property
    def alerts(self) -> DataFrame:
        return rules.velocity_alerts(self.payments, self.params)

    def enriched(self) -> DataFrame:
        return queueing.enriched_queue(self.queue, self.signals, self.params)

    def top_case_keys(self, day_start: int = 24, rank: int = 1) -> DataFrame:
        """Key of the queue's case at ``rank`` on ``day_start``: the investigator's usual first pick."""
        return self.queue.where((F.col("day_start_step") == day_start) & (F.col("day_rank") == rank)).select(
            *investigate.KEYS
        )

    def requests(self) -> DataFrame:
        return read_review_requests(self.spark, self.root)


# Rules and their building blocks


def outgoing_payments(spark: SparkSession, root: str) -> DataFrame:
    return rules.outgoing_payments(read_payments(spark, root))


def payment_day_buckets(spark: SparkSession, root: str) -> DataFrame:
    return rules.payment_day_buckets(read_payments(spark, root))


def drain_ratios(spark: SparkSession, root: str) -> DataFrame:
    return rules.drain_ratios(read_payments(spark, root))


def reason_codes(spark: SparkSession, root: str) -> DataFrame:
    return rules.reason_codes(read_payments(spark, root))


def balance_signals(spark: SparkSession, root: str) -> DataFrame:
    return _Review(spark, root).signals


def signal_day_rollup(spark: SparkSession, root: str) -> DataFrame:
    r = _Review(spark, root)
    return rules.signal_day_rollup(r.signals)


def balance_cases(spark: SparkSession, root: str) -> DataFrame:
    return _Review(spark, root).cases


def velocity_alerts(spark: SparkSession, root: str) -> DataFrame:
    return _Review(spark, root).alerts


def peak_velocity(spark: SparkSession, root: str) -> DataFrame:
    return rules.peak_velocity(read_payments(spark, root))


def priority_scores(spark: SparkSession, root: str) -> DataFrame:
    return queueing.priority_scores(_Review(spark, root).cases)


def case_day_ranks(spark: SparkSession, root: str) -> DataFrame:
    return queueing.case_day_ranks(_Review(spark, root).cases)


def daily_queue(spark: SparkSession, root: str) -> DataFrame:
    return _Review(spark, root).queue


def reason_texts(spark: SparkSession, root: str) -> DataFrame:
    return queueing.reason_texts(_Review(spark, root).queue)


def case_signals(spark: SparkSession, root: str) -> DataFrame:
    r = _Review(spark, root)
    return queueing.case_signals(r.queue, r.signals)


def case_max_signals(spark: SparkSession, root: str) -> DataFrame:
    r = _Review(spark, root)
    return queueing.case_max_signals(r.queue, r.signals)


def case_evidence_choice(spark: SparkSession, root: str) -> DataFrame:
    r = _Review(spark, root)
    return queueing.case_evidence_choice(r.queue, r.signals)


def enriched_queue(spark: SparkSession, root: str) -> DataFrame:
    return _Review(spark, root).enriched()


def queued_cases_without_signals(spark: SparkSession, root: str) -> DataFrame:
    r = _Review(spark, root)
    return queueing.queued_cases_without_signals(r.queue, r.signals)


def evidence_reason_disagreement(spark: SparkSession, root: str) -> DataFrame:
    return queueing.evidence_reason_disagreement(_Review(spark, root).enriched())


# Reports and previews


def signal_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.signal_breakdown(_Review(spark, root).signals)


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.stage_counts(reports.review_tables(read_payments(spark, root)))


def queue_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.queue_summary(_Review(spark, root).queue)


def duplicate_cases(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_cases(_Review(spark, root).enriched())


def top_velocity(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_velocity(_Review(spark, root).alerts)


def top_cases(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_cases(_Review(spark, root).cases)


def top_queue(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_queue(_Review(spark, root).queue)


def latest_enriched(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_enriched(_Review(spark, root).enriched())


def queue_day_profile(spark: SparkSession, root: str) -> DataFrame:
    r = _Review(spark, root)
    return reports.queue_day_profile(r.cases, r.queue)


# Drill-down


def case_lookup(spark: SparkSession, root: str) -> DataFrame:
    r = _Review(spark, root)
    return investigate.case_lookup(r.queue, r.top_case_keys())


def account_window(spark: SparkSession, root: str) -> DataFrame:
    r = _Review(spark, root)
    return investigate.account_window(r.payments, r.top_case_keys())


def case_evidence(spark: SparkSession, root: str) -> DataFrame:
    r = _Review(spark, root)
    return investigate.case_evidence(r.queue, r.signals, r.top_case_keys())


def case_context(spark: SparkSession, root: str) -> DataFrame:
    r = _Review(spark, root)
    return investigate.case_context(r.queue, r.payments, r.top_case_keys())


def investigate_batch_cases(spark: SparkSession, root: str) -> DataFrame:
    r = _Review(spark, root)
    return investigate.batch_cases(r.queue, investigate.requested_keys(r.requests()))


def investigate_batch_evidence(spark: SparkSession, root: str) -> DataFrame:
    r = _Review(spark, root)
    cases = investigate.batch_cases(r.queue, investigate.requested_keys(r.requests()))
    return investigate.batch_evidence(cases, r.signals)


def investigate_batch_context(spark: SparkSession, root: str) -> DataFrame:
    r = _Review(spark, root)
    cases = investigate.batch_cases(r.queue, investigate.requested_keys(r.requests()))
    return investigate.batch_context(cases, r.payments)


def review_request_resolution(spark: SparkSession, root: str) -> DataFrame:
    r = _Review(spark, root)
    return investigate.review_request_resolution(r.requests(), r.queue)


# Data quality


def payment_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.payment_quality_report(read_payments(spark, root))


def nonstandard_types(spark: SparkSession, root: str) -> DataFrame:
    return quality.nonstandard_types(read_payments(spark, root))


def duplicate_payment_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_payment_audit(read_payments(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrival_report(read_payments(spark, root))


# Analyses


def approx_daily_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_daily_active_accounts(read_payments(spark, root))


def approx_signal_accounts_per_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_signal_accounts_per_day(_Review(spark, root).signals)


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_amount_quantiles(read_payments(spark, root))


def approx_drain_ratio_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_drain_ratio_quantiles(read_payments(spark, root))


def approx_top_counterparties(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_top_counterparties(read_payments(spark, root))


def counterparty_novelty(spark: SparkSession, root: str) -> DataFrame:
    return analytics.counterparty_novelty(read_payments(spark, root))


def novel_counterparty_days(spark: SparkSession, root: str) -> DataFrame:
    return analytics.novel_counterparty_days(read_payments(spark, root))


def hit_rate_at_k(spark: SparkSession, root: str) -> DataFrame:
    r = _Review(spark, root)
    return analytics.hit_rate_at_k(r.queue, r.signals, r.payments)


def precision_at_k(spark: SparkSession, root: str) -> DataFrame:
    r = _Review(spark, root)
    return analytics.precision_at_k(r.queue, r.signals, r.payments)


def case_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return analytics.case_threshold_sweep(_Review(spark, root).rollup_exact)


def large_amount_calibration(spark: SparkSession, root: str) -> DataFrame:
    return analytics.large_amount_calibration(_Review(spark, root).rollup_exact)


def account_case_history(spark: SparkSession, root: str) -> DataFrame:
    r = _Review(spark, root)
    return analytics.account_case_history(r.cases, r.queue)


def rule_overlap_accounts(spark: SparkSession, root: str) -> DataFrame:
    r = _Review(spark, root)
    return analytics.rule_overlap_accounts(r.cases, r.alerts, r.queue)


def novelty_cases(spark: SparkSession, root: str) -> DataFrame:
    return analytics.novelty_cases(read_payments(spark, root))


def late_arrival_queue_impact(spark: SparkSession, root: str) -> DataFrame:
    return analytics.late_arrival_queue_impact(read_payments(spark, root))


def analyst_request_summary(spark: SparkSession, root: str) -> DataFrame:
    r = _Review(spark, root)
    return investigate.analyst_request_summary(r.requests(), r.queue)


def master_queue(spark: SparkSession, root: str) -> DataFrame:
    r = _Review(spark, root)
    return analytics.master_queue(r.cases, r.alerts)


def queued_case_baseline(spark: SparkSession, root: str) -> DataFrame:
    r = _Review(spark, root)
    return baseline.queued_case_baseline(r.queue, r.cases, r.payments)


def linked_account_rings(spark: SparkSession, root: str) -> DataFrame:
    r = _Review(spark, root)
    return rings.linked_account_rings(r.queue, r.signals)


def queue_stability(spark: SparkSession, root: str) -> DataFrame:
    return stability.queue_stability(read_payments(spark, root))


# Landing feed


def header_normalization(spark: SparkSession, root: str) -> DataFrame:
    return feed.header_normalization(read_payment_feed(spark, root))


def feed_row_ids(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_row_ids(read_payment_feed(spark, root))


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_quarantine(read_payment_feed(spark, root))


# Jobs that store tables.  Each run writes under a new folder inside the
# session's shared checkpoint folder and returns its main stored table.


def _work(spark: SparkSession, purpose: str) -> str:
    return new_work_dir(spark, purpose)


def _loaded(spark: SparkSession, root: str, purpose: str) -> str:
    work = _work(spark, purpose)
    jobs.store_transactions(read_payments(spark, root), work)
    return work


def velocity_rule_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.velocity_rule_job(spark, _loaded(spark, root, "velocity_rule_job")).table


def balance_anomaly_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.balance_anomaly_job(spark, _loaded(spark, root, "balance_anomaly_job")).table


def daily_queue_job(spark: SparkSession, root: str) -> DataFrame:
    work = _loaded(spark, root, "daily_queue_job")
    jobs.balance_anomaly_job(spark, work)
    return jobs.daily_queue_job(spark, work).table


def enrich_queue_job(spark: SparkSession, root: str) -> DataFrame:
    work = _loaded(spark, root, "enrich_queue_job")
    jobs.balance_anomaly_job(spark, work)
    jobs.daily_queue_job(spark, work)
    return jobs.enrich_queue_job(spark, work).table


def review_full_run(spark: SparkSession, root: str) -> DataFrame:
    return jobs.review_full_run(spark, read_payments(spark, root), _work(spark, "review_full_run"))


def review_run_report(spark: SparkSession, root: str) -> DataFrame:
    """The reports of every stage of a full run: row counts, signal breakdown, previews and the duplicate check."""
    work = _work(spark, "review_run_report")
    jobs.review_full_run(spark, read_payments(spark, root), work)
    return jobs.run_report(spark, work)


def review_restart_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """A full run stopped after the cases are stored and inside the queue's write, then started again."""
    work = _work(spark, "review_restart_after_stop")
    payments = read_payments(spark, root)
    try:
        jobs.review_full_run(spark, payments, work, stop_after=jobs.CASES)
    except jobs.RunStopped:
        pass
    stopped_queue = queueing.daily_queue(store.read_table(spark, work, jobs.CASES, schemas.CASES))
    store.write_uncommitted(stopped_queue, work, jobs.QUEUE)
    return jobs.review_full_run(spark, payments, work)


def investigate_case_job(spark: SparkSession, root: str) -> DataFrame:
    work = _work(spark, "investigate_case_job")
    jobs.review_full_run(spark, read_payments(spark, root), work)
    queue = store.read_table(spark, work, jobs.QUEUE, schemas.QUEUE)
    keys = queue.where((F.col("day_start_step") == 24) & (F.col("day_rank") == 1)).select(*investigate.KEYS)
    return jobs.investigate_case_job(spark, work, keys).table


def case_report_job(spark: SparkSession, root: str, subject: str | None = None, day_start: str | None = None) -> DataFrame:
    """One queued case with its evidence and context payments as one listing.

    ``subject`` and ``day_start`` are the account and the day's first step as
    typed; without them the case with the highest priority score is shown.
    """
    r = _Review(spark, root)
    if subject is None or day_start is None:
        named = r.queue.where(F.col("day_start_step").isNotNull() & (F.col("subject_entity_id") == strip_blanks("subject_entity_id")))
        top = reports.top_queue(named, 1).first()
        if top is None:
            return investigate.case_report(r.queue.limit(0), r.signals, r.payments)
        subject, day_start = top["subject_entity_id"], str(top["day_start_step"])
    keys = investigate.typed_case_key(spark, subject, day_start)
    return investigate.case_report(investigate.batch_cases(r.queue, keys), r.signals, r.payments)


def investigate_requests_job(spark: SparkSession, root: str) -> DataFrame:
    work = _work(spark, "investigate_requests_job")
    jobs.review_full_run(spark, read_payments(spark, root), work)
    return jobs.investigate_requests_job(spark, work, read_review_requests(spark, root)).table


def replace_table_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    return jobs.replace_table_roundtrip(_Review(spark, root).signals, _work(spark, "replace_table_roundtrip"))


def day_partitioned_layout(spark: SparkSession, root: str) -> DataFrame:
    return jobs.day_partitioned_layout(read_payments(spark, root), _work(spark, "day_partitioned_layout"))


def incremental_queue_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Replay the payments day by day of landing through the incremental refresh; the final stored queue."""
    return incremental.refresh_by_landing_date(spark, read_payments(spark, root), _work(spark, "incremental_queue_upsert"))
