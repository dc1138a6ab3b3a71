"""Calendar and seasonality features derived from the date dimension."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEARLY_FOURIER_ORDER = 3
_DAYS_PER_YEAR = 365.25


def calendar_features(origin: date) -> dict[str, Column]:
    """Return weekday and holiday indicators, yearly Fourier terms and the trend since `origin`."""
    years = f"datediff(date_key, DATE '{origin}') / {_DAYS_PER_YEAR}D"
    features = {"holiday": "double(is_holiday)", "trend": years}
    features |= {
        f"weekday_{day}": f"double(day_of_week_num = {day})" for day in range(2, 8)
    }
    for harmonic in range(1, _YEARLY_FOURIER_ORDER + 1):
        for trig_func in ("sin", "cos"):
            features[f"{trig_func}_{harmonic}"] = (
                f"{trig_func}(2 * pi() * {harmonic} * {years})"
            )
    return {name: F.expr(sql) for name, sql in features.items()}


def has_event() -> Column:
    return F.isnotnull("special_event").cast("double")
