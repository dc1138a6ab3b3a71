"""Session settings for the built-in queries: the as-of timestamp and the masking salt."""

import os
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from tallyhouse.functions.dates import DateRange

AS_OF_SETTING = "spark.tallyhouse.asOf"
SALT_SETTING = "spark.tallyhouse.masking.secret"
SALT_VARIABLE = "TALLYHOUSE_MASKING_SECRET"

# Use a fixed timestamp instead of the current time so query results are reproducible.
_DEFAULT_AS_OF = "2026-08-15 12:00:00"


def as_of(spark: SparkSession) -> datetime:
    """Return the reference timestamp for age and recency calculations."""
    return datetime.fromisoformat(spark.conf.get(AS_OF_SETTING, _DEFAULT_AS_OF))


def get_training_cutoff(spark: SparkSession) -> date:
    """Return the exclusive end date for training data, holding out the last year for testing."""
    return as_of(spark).date() - timedelta(days=365)


def get_forecast_quarter(spark: SparkSession) -> DateRange:
    """Return the first calendar quarter that begins after the training cutoff."""
    quarter_start = _next_quarter_start(get_training_cutoff(spark))
    return DateRange(
        quarter_start, _next_quarter_start(quarter_start) - timedelta(days=1)
    )


def get_masking_salt(spark: SparkSession) -> str:
    """Return the secret salt from the session config, else the environment. Raise if unset."""
    if salt := spark.conf.get(SALT_SETTING, None) or os.environ.get(SALT_VARIABLE):
        return salt
    raise ValueError(
        f"masking needs a secret salt; set {SALT_SETTING} or {SALT_VARIABLE}"
    )


def _next_quarter_start(day: date) -> date:
    year_offset, quarter_index = divmod((day.month + 2) // 3, 4)
    return date(day.year + year_offset, 3 * quarter_index + 1, 1)
