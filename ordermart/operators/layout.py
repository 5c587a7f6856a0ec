"""Laying out tables so that filters on any of several columns skip files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLED_ROWS = 10_000


def range_numbers(df: DataFrame, columns: Sequence[str], bits: int, rows: int = SAMPLED_ROWS) -> list[Column]:
    """For each column, in which of up to ``2 ** bits`` ranges of about equal size a row's value lies; null is in the first.

    The bounds come from about ``rows`` rows picked at random. They shape the
    layout only: every row gets a number.
    """
    share = min(1.0, rows / max(1, df.count()))
    sample = df.select(*columns).sample(share, seed=42).limit(2 * rows).toPandas()
    numbers = []
    for name in columns:
        values = sample[name].dropna().sort_values(ignore_index=True)
        places = sorted({len(values) * n >> bits for n in range(1, 1 << bits)}) if len(values) else []
        bounds = list(dict.fromkeys(values.iloc[place] for place in places))
        kind = df.schema[name].dataType
        passed = [F.when(F.col(name) >= F.lit(bound).cast(kind), 1).otherwise(0) for bound in bounds]
        numbers.append(reduce(lambda total, one: total + one, passed, F.lit(0)))
    return numbers


def interleaved(df: DataFrame, columns: Sequence[str], bits: int = 4) -> Column:
    """A number whose order keeps rows together that are close in all ``columns`` (a Z-order curve)."""
    numbers = range_numbers(df, columns, bits)
    out = F.lit(0)
    for bit in reversed(range(bits)):
        for number in numbers:
            out = F.shiftleft(out, 1).bitwiseOR(F.shiftright(number, bit).bitwiseAND(F.lit(1)))
    return out
