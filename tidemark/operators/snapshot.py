"""The date x entity spine of entity snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_spine(calendar: DataFrame, entities: DataFrame) -> DataFrame:
    """Every calendar row x every distinct entity.

    The calendar is bounded by its span (a few hundred days a year), so it is
    the broadcast side; entities are made distinct first, so the product is
    days x entities and not days x entity-days.
    """
    return entities.distinct().crossJoin(F.broadcast(calendar))
