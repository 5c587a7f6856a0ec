"""Mixing sources to target weights along a training run.

Each source has a weight for every phase of the run. Integrating the weights
gives the words that the run has asked of a source by any moment. Inverting
that curve gives every document of the source its position in the run: the
moment at which the demand reaches the words before it. A source asked for
more words than it has starts again, so its documents get a second position.
Sorting by position yields the training order. Everything is a Spark expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.frames import checkpointed, free_name, read_folder_table, stored

WORD = r"[^\x20\x09-\x0D]+"
STRETCHES = 1024

# Weights of the first, second and third source by name, and so on in turn, in each
# third of the run. Over the whole run they average to 5, 2 and 1.
PHASES = ((6.0, 1.5, 0.5), (5.0, 2.0, 1.0), (4.0, 2.5, 1.5))


def source_targets(sizes: DataFrame, phases: Sequence[Sequence[float]] = PHASES, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words asked of each source: ``share`` of all words dealt out by weight.

    ``sizes`` has a row a source: ``source`` and ``source_size``. No target
    exceeds ``most`` times its source; what is cut off goes to the others by
    weight until none is above. Sources are ranked by code point, null last,
    and take the weights in turn. Adds ``target`` and ``curve``, the part of
    the target asked for by the end of each phase.
    """
    cycle = len(phases[0])
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    mean = [sum(phase[i] for phase in phases) / len(phases) for i in range(cycle)]
    curves = [[sum(phase[i] for phase in phases[:n + 1]) / sum(phase[i] for phase in phases)
               for n in range(len(phases))] for i in range(cycle)]
    place = ((F.row_number().over(by_name) - 1) % cycle + 1).cast("int")
    ranked = (sizes.withColumn("place", place)
              .withColumn("weight", F.element_at(F.lit(mean), F.col("place")))
              .withColumn("curve", F.element_at(F.array(*[F.lit(curve) for curve in curves]), F.col("place")))
              .withColumn("cap", F.lit(most) * F.col("source_size")))
    # Sources reach their cap in this order. The level is what one unit of weight
    # gets once all before a source have stopped at their caps; it holds from the
    # first source on that stays below its own.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    before, throughout = (filling.rowsBetween(Window.unboundedPreceding, end)
                          for end in (-1, Window.unboundedFollowing))
    whole = Window.partitionBy(F.lit(1))
    left = F.lit(share) * F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    below = F.when(F.col("weight") * F.col("level") <= F.col("cap"), F.col("level"))
    return (ranked.withColumn("level", left / weights_left)
            .withColumn("level", F.first(below, ignorenulls=True).over(throughout))
            .withColumn("target", F.least(F.col("cap"), F.col("weight") * F.col("level")))
            .select("source", "source_size", "target", "curve"))


def _position(words: Column, target: Column, curve: Column, phases: int) -> Column:
    """The moment (0 to 1) at which the demand reaches ``words``; past 1, never during the run."""
    part = F.try_divide(words, target)
    moment = F.lit(1.0)
    for number in reversed(range(phases)):
        start = F.lit(0.0) if number == 0 else F.element_at(curve, number)
        slope = F.element_at(curve, number + 1) - start
        inside = (number + F.coalesce(F.try_divide(part - start, slope), F.lit(0.0))) / phases
        moment = F.when(part < F.element_at(curve, number + 1), inside).otherwise(moment)
    return moment


def training_positions(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                       phases: Sequence[Sequence[float]] = PHASES, share: float = 1.5,
                       most: int = 2) -> DataFrame:
    """For every row of ``docs``: ``key``, ``source``, ``size``, its source's ``source_size`` and
    ``target``, and ``positions``, the moments at which the run takes it.

    A document is taken when the demand reaches its middle, so each source
    comes within half a document of its target, and at most ``most`` times.
    Documents of a source follow a hash of their key: reruns agree, and no
    order of the input matters. A null or empty text has size 0 and is never
    taken. Null sources are a source of their own. Rows that repeat a key
    count one after the other.
    """
    order = F.xxhash64(F.col(key))
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                       F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       order.alias("turn")).withColumn("stretch", F.pmod(F.shiftright("turn", 40), F.lit(STRETCHES)))
    rows = checkpointed(rows)
    # A source may hold a third of all rows, so its running total is taken in
    # stretches: few totals in one place, then the rows of each stretch.
    sums = rows.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), phases, share, most)
    starts = stored(
        sums.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of", "words"),
        "mix-targets")
    within = Window.partitionBy("source", "stretch").orderBy("turn", "key", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = rows.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("r").join(
        starts.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")) & (F.col("r.stretch") == F.col("s.stretch")))
    middle = F.col("start") + F.col("ahead") + F.col("size") / 2
    moments = F.array(*[_position(middle + time * F.col("source_size"), F.col("target"), F.col("curve"), len(phases))
                        for time in range(most)])
    taken = F.when((F.col("size") > 0) & (F.col("target") > 0), F.filter(moments, lambda moment: moment < 1))
    return placed.select(F.col("key").alias(key), F.col("r.source").alias(source), "size", "source_size", "target",
                         F.coalesce(taken, F.array().cast("array<double>")).alias("positions"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, in the order of training.

    Documents that are never taken follow at the end.
    """
    placed = training_positions(read_folder_table(spark, folder, "documents"))
    unused = 1 + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    placed = placed.withColumn("position", F.coalesce(F.get("positions", F.lit(0)), unused))
    return placed.select("doc_id", "size", "source_size", "target",
                         (F.col("size") * F.size("positions")).alias("taken"), "position").orderBy("position", "doc_id")


def mix_in_training_order(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` as the run reads them: a row for every time a document is taken, by position.

    Rows that share an id are one document here; each is taken as often as the
    first of them.
    """
    key, positions, position = (free_name(docs, name) for name in ("mix_id", "mix_positions", "mix_position"))
    placed = training_positions(docs).filter(F.size("positions") > 0)
    taken = stored(placed.groupBy("doc_id").agg(F.min_by("positions", F.col("positions")[0]).alias("positions"))
                   .withColumnsRenamed({"doc_id": key, "positions": positions}), "mix-positions")
    rows = docs.join(taken, F.col("doc_id").eqNullSafe(F.col(key)))
    return rows.select(*docs.columns, F.explode(positions).alias(position)).orderBy(position).drop(position)
