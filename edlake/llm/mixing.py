"""Mixing sources to target weights by weighted fair queueing.

Each source's documents queue in a random but repeatable order, again from the
start when the source is to be repeated. A document's virtual finish time is
the source's words up to and including it, divided by the source's target.
Serving documents by finish time keeps every source's share right at any point
of the mix, which ends where the total budget is spent.

Running sums over a source or over the whole mix never meet in one task: rows
fall in ranges of their order, the sums of ranges are added up, and only rows
of one range are put in order together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from edlake.llm.tables import stored

#: Ranges that an order is cut into.
RANGES = 1 << 12
#: Times that a source may be used at most.
MOST_REPEATS = 2.0
#: Words of the mix as a share of all words.
BUDGET = 1.5


def word_count(text: Column) -> Column:
    """Runs of characters other than blank and tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, budget: float = BUDGET, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size, weight; a row for each source) with its
    ``target``: the budget, a share of all sizes, dealt by weight. No target
    passes ``most_repeats`` times the source's size; what is over is dealt out
    again among the others.

    The sources that end at their limit are those with the least room for
    their weight, so one pass over the sources in that order finds them.
    """
    room = F.col("source_size") * F.lit(float(most_repeats))
    order = Window.orderBy(room / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(float(budget)) - F.coalesce(F.sum(room).over(before), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = sizes.withColumn("_room", room).withColumn("_level", left / weights)
    level = level.withColumn("_open", F.col("_level") * F.col("weight") < F.col("_room"))
    # The first source below its limit sets the level for all after it.
    level = level.withColumn("_level", F.min(F.when(F.col("_open"), F.struct(F.col("_room") / F.col("weight"), "_level"))).over(everything)["_level"])
    return level.withColumn("target", F.least("_room", F.coalesce(F.col("_level") * F.col("weight"), F.col("_room")))).drop("_room", "_level", "_open")


def _running(rows: DataFrame, group: list[str], place: str, order: list[str], value: str, total: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows of ``group`` up to and
    including each, by ``place`` (a number from 0 to below 1) and ``order``."""
    rows = rows.withColumn("_range", F.floor(F.col(place) * RANGES).cast("int"))
    sums = rows.groupBy(*group, "_range").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*[F.col(c).alias(f"_{c}") for c in group], F.col("_range").alias("_of"),
                       F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    same = F.col("_range") == F.col("_of")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    within = Window.partitionBy(*group, "_range").orderBy(place, *order)
    rows = rows.withColumn("_within", F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    return rows.join(sums, same).withColumn(total, F.col("_before") + F.col("_within")).drop(
        "_range", "_of", "_before", "_within", *[f"_{c}" for c in group])


def mixed_times(docs: DataFrame, weights: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", budget: float = BUDGET, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """One row per document: ``id_col``, ``size`` in words, its source's
    ``source_size`` and ``target``, ``times`` (how often the mix takes it) and,
    before that, ``taken`` (the words of those times).

    ``weights`` has a ``source`` and a positive ``weight`` for each source; a
    null source is one too. Documents are numbered by id; null and wordless
    texts have size 0 and are taken as often as their place in the queue says.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = sizes.join(weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight")),
                       F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    targets = stored(source_targets(sizes, budget, most_repeats), "targets")

    place = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    queued = _running(rows.withColumn("place", place), ["source"], "place", ["id"], "size", "queued")
    targets = targets.select(F.col("source").alias("_source"), "source_size", "target")
    queued = queued.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "place")
    passes = F.sequence(F.lit(0), F.lit(int(-(-most_repeats // 1)) - 1))
    # A source without words has no target and is served at once.
    finish = F.try_divide(F.col("queued") + F.col("turn") * F.col("source_size"), F.col("target"))
    # Targets add up to the budget, so the mix ends close to finish time 1.
    served = queued.withColumn("turn", F.explode(passes)).withColumn("finish", F.coalesce(finish, F.lit(0.0)))
    served = served.where("finish < 2").withColumn("place", F.col("finish") / 2)
    served = _running(served, [], "place", ["id", "turn"], "size", "served")
    total = targets.agg(F.sum("target").alias("total"))
    taken = served.join(F.broadcast(total)).where(F.col("served") <= F.col("total") + 0.5).groupBy("id").agg(F.count("*").alias("times"))
    out = queued.join(taken, "id", "left").withColumn("times", F.coalesce("times", F.lit(0)))
    return out.select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "times")
