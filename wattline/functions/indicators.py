"""The five derived energy indicators of the gold table.

Each is a plain ratio or product with no clamping or rounding. A zero divisor
gives NULL through ``try_divide``, never an error or infinity, so the result
is the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INDICATORS = (
    "renewable_ratio",
    "fossil_ratio",
    "gdp_per_capita",
    "energy_efficiency_score",
    "carbon_risk_score",
)


def renewable_ratio() -> Column:
    """Renewable share of electricity generation; may exceed 1."""
    return F.try_divide(F.col("renewables_electricity"), F.col("electricity_generation"))


def fossil_ratio() -> Column:
    """Fossil share of electricity generation."""
    return F.try_divide(F.col("fossil_electricity"), F.col("electricity_generation"))


def gdp_per_capita() -> Column:
    """GDP per person."""
    return F.try_divide(F.col("gdp"), F.col("population"))


def energy_efficiency_score() -> Column:
    """Total GDP over energy use per person; grows with the country's size."""
    return F.try_divide(F.col("gdp"), F.col("energy_per_capita"))


def carbon_risk_score() -> Column:
    """Carbon intensity weighted by the fossil ratio; NULL when the ratio is."""
    return F.col("carbon_intensity_elec") * fossil_ratio()


def indicator_columns() -> dict[str, Column]:
    """All five indicators by name, for ``withColumns``."""
    return {
        "renewable_ratio": renewable_ratio(),
        "fossil_ratio": fossil_ratio(),
        "gdp_per_capita": gdp_per_capita(),
        "energy_efficiency_score": energy_efficiency_score(),
        "carbon_risk_score": carbon_risk_score(),
    }


def zero_if_missing(column: Column) -> Column:
    """NULL or NaN becomes 0 (NaN only exists for floating types)."""
    return F.coalesce(F.nanvl(column, F.lit(0.0)), F.lit(0.0))
