"""Queued accounts that belong together because their payments meet.

Two accounts are linked when flagged payments of both name one counterparty,
or when one names the other.  A ring is everything that such links connect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casequeue.config import DEFAULT_PARAMS, ReviewParams
from casequeue.operators.case_rows import matched_rows
from casequeue.session import shared_dir


def connected(links: DataFrame) -> DataFrame:
    """For pairs ``(a, b)`` of any orderable ids, the smallest id that each one reaches: ``(id, smallest)``.

    Each round every id hands its larger neighbours, then its smaller ones, to
    the smallest it knows, so long chains shrink by half or more.  Neighbours
    stay in rows of their own: an id with very many is never gathered.
    """
    shared_dir(links.sparkSession)

    def downwards(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()

    def hand_over(pairs: DataFrame, larger_only: bool) -> DataFrame:
        smallest = pairs.groupBy("a").agg(F.min("b").alias("smallest"))
        known = pairs.join(smallest, "a").withColumn("smallest", F.least("smallest", "a"))
        if larger_only:
            return downwards(known.where("b > a").selectExpr("b AS a", "smallest AS b"))
        return downwards(known.selectExpr("explode(array(a, b)) AS a", "smallest AS b"))

    pairs, before = downwards(links.select("a", "b")).checkpoint(), None
    while True:
        state = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or not state[0]:
            return pairs.selectExpr("a AS id", "b AS smallest").union(pairs.select("b", "b").distinct())
        before = state
        upwards = hand_over(pairs.union(pairs.select("b", "a")), larger_only=True)
        pairs = hand_over(upwards, larger_only=False).checkpoint()


def linked_account_rings(queue: DataFrame, signals: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """The rings of two or more queued accounts, one row an account.

    ``ring_id`` is the ring's smallest account by code points; NULL
    counterparties link nothing.  Accounts and counterparties share one set of
    names, so a counterparty that is itself queued joins the ring.
    """
    named = matched_rows(queue.select("subject_entity_id", "day_start_step"), signals, "subject_entity_id", ["tx_rowid", "namedest"], params)
    links = named.select(F.col("w.subject_entity_id").alias("a"), F.col("r.namedest").alias("b")).where("b IS NOT NULL").distinct()
    accounts = queue.where("subject_entity_id IS NOT NULL").groupBy("subject_entity_id").agg(F.count("day_start_step").alias("queued_days"))
    found = accounts.join(connected(links).withColumnRenamed("id", "subject_entity_id"), "subject_entity_id").checkpoint()
    rings = found.groupBy("smallest").agg(F.min("subject_entity_id").alias("ring_id"), F.count("*").alias("ring_size")).where("ring_size > 1")
    return found.join(rings, "smallest").select("subject_entity_id", "ring_id", "ring_size", "queued_days")
