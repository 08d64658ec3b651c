"""Mixing sources to target weights, in an order that keeps the mix even throughout.

Every source's documents are shuffled and laid end to end, and again for each
repeat, and that stream of words is cut into blocks of equal length.  The mix
is a sequence of slots.  Slot ``t`` stands at the point ``t`` times the golden
ratio, modulo one, and belongs to the source whose share of the unit interval
holds that point.  Such points fill the interval evenly at every length, so
any stretch of the mix has each source close to its share.  A source's n-th
slot takes its n-th block.

Targets: sources share the wanted number of words by weight, but none may give
more than ``repeats`` times its own words; what is left over goes to the
others by weight.  Each source's blocks are as long as its number of slots
needs to give exactly its target, rounded down to whole words.  A source so
small that no point meets its share gets one short block.

Defined cases: a null text has no words, and documents without words are in
no block; a null source is a source of its own; rows that repeat an id are
documents of their own; sources without a positive weight give nothing; a
document longer than a block is spread over neighbouring blocks.  An empty
table gives an empty mix.  The order depends on ids and texts alone, so the
same documents always give the same mix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casequeue.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"

# Words of a block, rows numbered by one task, and the rows up to which a table of sources is broadcast.
BLOCK, SLICE, SMALL = 4096, 2000, 20_000

GOLDEN = "0.618033988749894848BD"


@dataclass(frozen=True)
class Mix:
    """``documents``: id, source, size, the source's size and target, and ``stream`` and ``begins``, the row's own key.

    ``pieces``: what the mix takes, in the order of ``slot``, ``stream`` and
    ``place``: the words from ``start`` of a document, ``length`` of them.
    """

    documents: DataFrame
    pieces: DataFrame


def _stored(df: DataFrame, name: str) -> DataFrame:
    folder = f"{new_work_dir(df.sparkSession, 'mixing')}/{name}"
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _running(rows: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of a ``stream``; ``part`` cuts it into slices that tasks share."""
    parts = rows.groupBy("stream", "part").agg(F.expr(f"sum({value})").alias("_sum"))
    earlier = Window.partitionBy("stream").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("stream", "part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("stream", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("_inside", F.coalesce(F.sum(F.expr(value)).over(within), F.lit(0)))
    return inside.join(parts, ["stream", "part"]).withColumn(name, F.expr("_before + _inside")).drop("_before", "_inside", "part")


def source_targets(sources: DataFrame, wanted: float, repeats: int) -> DataFrame:
    """Share ``wanted`` words: add each source's ``target`` to rows of ``source``, ``source_size`` and ``weight``, one row a source.

    Sources are filled like vessels of different sizes: those full first, by
    their size over their weight, stop at their limit, and the common level of
    the others is the highest that any step of this order gives.
    """
    limit, ratio = f"CAST({repeats} * source_size AS DOUBLE)", f"{repeats} * source_size / weight"
    order = Window.orderBy(F.expr(ratio), F.col("source").asc_nulls_last())
    used = F.coalesce(F.sum(F.expr(limit)).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = sources.withColumn("_level", (F.lit(float(wanted)) - used) / open_weight).withColumn("_level", F.max("_level").over(Window.partitionBy()))
    return level.withColumn("target", F.expr(f"least({limit}, _level * weight)")).drop("_level")


def mix(documents: DataFrame, weights: DataFrame, share: float = 1.0, repeats: int = 2, block: int = BLOCK) -> Mix:
    """Mix ``documents`` (``doc_id``, ``source``, ``text``) by the ``weight`` of each ``source``.

    The mix has ``share`` times as many words as all documents, and repeats
    no document more than ``repeats`` times.
    """
    spark = documents.sparkSession
    sizes = _stored(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        # Shuffles the documents; only rows equal in id and text share a key.
        F.expr("shiftrightunsigned(xxhash64(doc_id, text), 1)").alias("key")), "sizes")

    # One row a source; everything below numbers sources instead of naming them.
    found = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    given = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    weighed = found.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    weighed = weighed.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    none = weighed.where("weight IS NULL OR weight = 0").withColumn("target", F.lit(0.0))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    shares = source_targets(weighed.where("weight > 0"), share * total, repeats).unionByName(none)
    before = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    sources = _stored(shares.withColumn("words", F.expr("CAST(floor(target) AS BIGINT)")).select(
        "source", "source_size", "target", "words", "n", F.row_number().over(before.rowsBetween(Window.unboundedPreceding, 0)).alias("stream"),
        F.coalesce(F.sum("words").over(before), F.lit(0)).alias("low")), "sources")
    n_sources, words = sources.agg(F.count("*"), F.coalesce(F.sum("words"), F.lit(0))).first()

    def small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if n_sources <= SMALL else df

    # Slots: points of the unit interval, matched with the sources' shares by the cell they fall into.
    slots, cells = -(-words // block), 4 * n_sources
    points = spark.range(slots).selectExpr("id AS slot", f"CAST((id * {GOLDEN}) % 1 AS DOUBLE) AS point")
    points = points.withColumn("cell", F.expr(f"CAST(floor(point * {cells}) AS BIGINT)"))
    spans = sources.where("words > 0").selectExpr("stream", f"low / {words}D AS low", f"(low + words) / {words}D AS high")
    spans = spans.withColumn("cell", F.expr(f"explode(sequence(CAST(floor(low * {cells}) AS BIGINT), CAST(floor(high * {cells}) AS BIGINT)))"))
    met = points.join(small(spans), "cell").where("point >= low AND point < high").selectExpr("stream", "slot", f"slot DIV {SLICE} AS part")
    counts = met.groupBy("stream").agg(F.count("*").alias("slots"))
    blocks = _stored(sources.join(counts, "stream", "left").selectExpr(
        "*", "slots IS NULL AND words > 0 AS missed", "CAST(ceil(words / coalesce(slots, 1)) AS BIGINT) AS block"), "blocks")
    missed = blocks.where("missed").selectExpr("stream", f"pmod(xxhash64(source), {max(slots, 1)}) AS slot", "0L AS rank")
    ranked = _running(met, ["slot"], "1L", "rank").select("stream", "slot", "rank").union(missed)

    # Documents: their places in the shuffled stream of their source.
    named = small(blocks.select(F.col("source").alias("_source"), "stream", "source_size", "target", "n"))
    rows = sizes.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rows = rows.withColumn("part", F.expr(f"shiftright(shiftright(key, 32) * (1 + n DIV {SLICE}), 31)")).drop("n")
    placed = _stored(_running(rows, ["key", "doc_id"], "size", "begins").drop("key"), "documents")

    # Each stretch of a document that falls into one block; the last block ends with the source's target.
    passes = placed.where("size > 0").join(small(blocks.select("stream", "words", "block")), "stream").withColumn(
        "at", F.expr(f"explode(transform(sequence(0, {repeats - 1}), i -> begins + i * source_size))")).where("at < words")
    passes = passes.withColumn("until", F.expr("least(at + size, words)"))
    cut = passes.withColumn("rank", F.expr("explode(sequence(at DIV block, (until - 1) DIV block))")).selectExpr(
        "stream", "rank", "begins", "doc_id", "greatest(at, rank * block) - at AS start",
        "least(until, (rank + 1) * block) - greatest(at, rank * block) AS length", "greatest(at, rank * block) - rank * block AS place")
    return Mix(placed, cut.join(ranked, ["stream", "rank"]).select("slot", "stream", "place", "doc_id", "begins", "start", "length"))
