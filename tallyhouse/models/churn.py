"""Predict customer churn, defined by default as a year without an order."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.linear import fit_linear_model
from tallyhouse.sources.scratch import checkpoint

_FEATURES = {
    "years_silent": "recency_days / 365",
    "log_silence": "ln(1 + recency_days)",
    "log_visits": "ln(visits)",
    "log_recent_visits": "ln(1 + recent_visits)",
    "came_once": "visits = 1",
    "log_tenure": "ln(1 + tenure_days)",
    # Expected visits since the last order, given the customer's historical visit frequency.
    "log_missed_visits": "ln(1 + recency_days * visits / (tenure_days + 90))",
}


def predict_churn(
    order_lines: DataFrame, cutoff: date, horizon_months: int = 12
) -> DataFrame:
    """Return each customer's churn probability and actual outcome over the horizon from `cutoff`.

    The model is trained on a snapshot from one horizon earlier, so all training labels are known
    by the cutoff. Order lines on or after the cutoff affect only the `lapsed` column.
    """
    order_date = F.col("order_date")
    as_of = F.col("asked_on")
    prior_date = F.when(order_date < as_of, order_date)
    in_horizon = (order_date >= as_of) & (
        order_date < F.add_months(as_of, horizon_months)
    )
    snapshot_dates = F.array(
        F.lit(cutoff), F.add_months(F.lit(cutoff), -horizon_months)
    )
    snapshots = checkpoint(
        order_lines.select("cust_num", order_date)
        .dropna()
        .distinct()
        .withColumn("asked_on", F.explode(snapshot_dates))
        .groupBy("cust_num", as_of)
        .agg(
            F.datediff(as_of, F.max(prior_date)).alias("recency_days"),
            F.datediff(F.max(prior_date), F.min(prior_date)).alias("tenure_days"),
            F.count(prior_date).alias("visits"),
            F.count_if(prior_date >= F.add_months(as_of, -horizon_months)).alias(
                "recent_visits"
            ),
            (~F.bool_or(in_horizon)).alias("lapsed"),
        )
        .filter(F.col("visits") > 0)
    ).selectExpr("*", *(f"double({sql}) AS {name}" for name, sql in _FEATURES.items()))

    train_df = snapshots.filter(as_of < cutoff)
    model = fit_linear_model(
        train_df, list(_FEATURES), "lapsed", "binomial", ridge=0.01
    )
    return snapshots.filter(as_of == cutoff).select(
        "cust_num", "recency_days", "lapsed", model.predict().alias("churn_score")
    )
