"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Status labels of a shipment or container, computed from its dates.
STATUS_UNKNOWN = "INCONNU"
STATUS_IN_TRANSIT = "EN COURS"
STATUS_RECEIVED = "RECU"

# The two declared status values a shipment may carry.
DECLARED_STATUSES = ("EN ATTENTE", "EXPEDIE")

# Placeholders shown instead of a missing reception date.
PENDING = "A CONFIRMER"
PENDING_SUMMARY = "A Confirmer"
PENDING_UNASSIGNED = "A confirmer"

# French month names without accents, January to December.
MONTH_NAMES = ("JANVIER", "FEVRIER", "MARS", "AVRIL", "MAI", "JUIN", "JUILLET", "AOUT",
               "SEPTEMBRE", "OCTOBRE", "NOVEMBRE", "DECEMBRE")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(c: str | Column, precision: int, scale: int) -> Column:
    """Cast to ``decimal(precision, scale)``."""
    return col(c).cast(T.DecimalType(precision, scale))


def zero(c: str | Column) -> Column:
    """``coalesce(c, 0)``."""
    return F.coalesce(col(c), F.lit(0))


def round2(c: str | Column) -> Column:
    """Round to cents, half away from zero (Spark's decimal rounding)."""
    return F.round(col(c), 2)


def status(shipped: str | Column, received: str | Column) -> Column:
    """Status from a ship (or dispatch) date and a reception date.

    No ship date gives ``INCONNU`` even when a reception exists; a ship date
    without reception gives ``EN COURS``; both give ``RECU``, also when the
    reception precedes shipping.
    """
    return (F.when(col(shipped).isNull(), F.lit(STATUS_UNKNOWN))
            .when(col(received).isNull(), F.lit(STATUS_IN_TRANSIT))
            .otherwise(F.lit(STATUS_RECEIVED)))


def reception_text(received: str | Column, placeholder: str = PENDING) -> Column:
    """The reception date as ``yyyy-MM-dd``, or a placeholder when it is missing.

    The date is formatted before the fallback, so text never has to be cast
    back to a date.
    """
    return F.coalesce(F.date_format(col(received), "yyyy-MM-dd"), F.lit(placeholder))


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col(c)), "month")


def month_name(period: str | Column) -> Column:
    """French month name of a date; NULL for a NULL date."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when(col(period).isNotNull(), F.element_at(names, F.month(col(period))))


def period_columns(period: str | Column) -> list[Column]:
    """``period``, ``year``, ``month`` and ``month_name`` of a month-start date."""
    p = col(period)
    return [p.alias("period"), F.year(p).alias("year"), F.month(p).alias("month"),
            month_name(p).alias("month_name")]


def charge(weight: str | Column, price: str | Column) -> Column:
    """Freight charge of one line: weight times unit price, NULL if either is NULL."""
    return col(weight) * col(price)
