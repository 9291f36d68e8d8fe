"""Tables whose extra columns may have any name."""

from __future__ import annotations

from pyspark.sql import DataFrame


def set_aside(df: DataFrame, *used: str) -> DataFrame:
    """``df`` with the columns in the same order, all but the ``used`` ones named by their place.

    Code that adds columns of its own can then not meet one of the same name. ``toDF``
    with the first names gives them back.
    """
    return df.toDF(*(name if name in used else f"column {i}" for i, name in enumerate(df.columns)))
