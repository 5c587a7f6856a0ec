"""Column expressions over codes, flags and quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def variation_type(is_virtual: Column | str, is_variant: Column | str) -> Column:
    """Product variation class from its two Y/N flags, compared case-sensitively.

    N/N Standard, N/Y Variant, Y/N Virtual, Y/Y Both; anything else is null.
    """
    v = F.col(is_virtual) if isinstance(is_virtual, str) else is_virtual
    w = F.col(is_variant) if isinstance(is_variant, str) else is_variant
    return (
        F.when((v == "N") & (w == "N"), F.lit("Standard"))
        .when((v == "N") & (w == "Y"), F.lit("Variant"))
        .when((v == "Y") & (w == "N"), F.lit("Virtual"))
        .when((v == "Y") & (w == "Y"), F.lit("Both"))
    )


def when_status(status: Column | str, code: str, value: Column | str) -> Column:
    """``value`` where the status equals ``code`` exactly, else null."""
    s = F.col(status) if isinstance(status, str) else status
    v = F.col(value) if isinstance(value, str) else value
    return F.when(s == F.lit(code), v)


def has_fraction(q: Column | str) -> Column:
    """True when a decimal quantity is not a whole number; null stays null."""
    c = F.col(q) if isinstance(q, str) else q
    return c != F.floor(c)


def whole_number(q: Column | str, name: str, strict: bool = True) -> Column:
    """A decimal quantity as bigint, never truncated.

    A plain cast would turn 2.5 into 2 without notice. With ``strict`` a
    fractional value fails the job (the table must not load it); otherwise
    it becomes null, and the row is reported by the quantity validation.
    """
    c = F.col(q) if isinstance(q, str) else q
    on_fraction = F.raise_error(F.concat(F.lit(f"fractional {name}: "), c.cast("string"))) if strict \
        else F.lit(None)
    return F.when(has_fraction(c), on_fraction).otherwise(c.cast("bigint")).cast("bigint")


def item_problem() -> Column:
    """Why an order item's quantities or price cannot enter the facts; null if they can."""
    return (F.when(F.col("quantity").isNull(), "quantity_null")
            .when(has_fraction("quantity"), "quantity_fraction")
            .when(F.coalesce(has_fraction("cancel_quantity"), F.lit(False)), "cancel_fraction")
            .when(F.col("unit_price").isNull(), "price_null"))
