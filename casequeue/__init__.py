"""casequeue: payment review on Spark.

Two detection rules over payment records, per-account daily cases, a
top-200 daily review queue with evidence and reason text, and investigator
drill-down, as lazy DataFrame transformations.  See ``casequeue.queries``
for every named query and ``casequeue.plans`` for jobs that store tables.
"""

__version__ = "0.1.0"
