"""Forward as-of lookup: the version in force after an event.

For each event, among the versions of its key whose end is null or strictly
after the event time, take the one with the earliest non-null end, else an
open one (null end), else nothing. Versions sharing an end, and several open
versions, are reduced to the smallest value, nulls last. An event with a null
time sees only open versions.

The versions of a key become one sorted list, which events join many-to-one and
search by halving. Events are shuffled once, each gives one row, and a long
history costs a few more steps. The lists are written out first. Their size is
then known, so Spark broadcasts them when small; when they are large, both sides
of the join come straight from a shuffle, and adaptive execution can split a key
that holds a large share of all events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.sources.tables import write_table


def _ends_passed(chain: str, time: Column) -> Column:
    """How many of the versions in ``chain``, sorted by end, have ended at ``time``."""
    def step(passed: Column, bit: Column) -> Column:
        further = passed + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(F.col(chain), further - 1)["end"] <= time, further).otherwise(passed)

    highest = F.floor(F.log2(F.array_size(chain) + 1)).cast("int")
    return F.aggregate(F.sequence(highest, F.lit(0), F.lit(-1)), F.lit(0), step)


def version_chains(versions: DataFrame, keys: Sequence[str], thru: str, value: str) -> DataFrame:
    """One row per key: its ended versions as a list sorted by end (``_chain``), and its open one (``_open``)."""
    ends = versions.dropna(subset=list(keys)).groupBy(*keys, F.col(thru).alias("_end")).agg(F.min(value).alias("_value"))
    ended = F.when(F.col("_end").isNotNull(), F.struct(F.col("_end").alias("end"), F.col("_value").alias("value")))
    return ends.groupBy(*keys).agg(
        F.sort_array(F.collect_list(ended)).alias("_chain"),
        F.max(F.when(F.col("_end").isNull(), F.col("_value"))).alias("_open"))


def chain_between(first: Column, last: Column) -> Column:
    """The part of ``_chain`` that events from ``first`` to ``last`` can meet."""
    passed = _ends_passed("_chain", first)
    return F.slice("_chain", passed + 1, _ends_passed("_chain", last) - passed + 1)


def with_version_in_force(events: DataFrame, event_time: str, out: str) -> DataFrame:
    """Turn the ``_chain`` and ``_open`` of each event's key into ``out``, the value in force after the event."""
    time = F.col(event_time)
    following = F.when(time.isNotNull(), F.get("_chain", _ends_passed("_chain", time)))
    return events.withColumn("_next", following).withColumn(
        out, F.when(F.col("_next").isNotNull(), F.col("_next.value")).otherwise(F.col("_open"))
    ).drop("_chain", "_open", "_next")


def asof_next_expiry(events: DataFrame, versions: DataFrame, keys: Sequence[str],
                     event_time: str, thru: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the value of the version in force after each event."""
    chains = write_table(version_chains(versions, keys, thru, value), "version-chains")
    return with_version_in_force(events.join(chains, list(keys), "left"), event_time, out)
