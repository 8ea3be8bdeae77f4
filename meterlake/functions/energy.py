"""Core energy formulas shared by all metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.rules import DAYS_PER_YEAR, DEFAULT_RULES, Rules


def unmetered_wh(
    power_kw: Column, kitchen_wh: Column, laundry_wh: Column, climate_wh: Column
) -> Column:
    """Return the main meter's Wh for one minute that no submeter accounts for.

    The result is 0 if the submeter total exceeds the main meter or any reading is null.
    """
    return F.greatest(
        power_kw * 1000 / 60 - kitchen_wh - laundry_wh - climate_wh, F.lit(0.0)
    )


def estimated_cost(wh: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the cost in EUR at the flat tariff, excluding taxes and standing charges."""
    return wh / 1000 * rules.tariff_eur_per_kwh


def energy_intensity(kwh: Column, sqft: Column) -> Column:
    """Return kWh per square foot, or null unless the area is positive."""
    return F.when(sqft > 0, kwh / sqft)


def annualized_eui(kwh: Column, sqft_days: Column) -> Column:
    """Return annual kWh per square foot, given kWh and floor area summed over days with data."""
    return energy_intensity(DAYS_PER_YEAR * kwh, sqft_days)
