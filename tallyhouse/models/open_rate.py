"""Predict a campaign's open rate from features available before it is sent."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import PLACEHOLDER_DATE
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.models.tokens import (
    category_tokens,
    log2_bucket,
    build_token_vectorizer,
    word_tokens,
)
from tallyhouse.sources.scratch import spill

# Regularisation strength, in pseudo-observations per token in which that token has no effect.
_PRIOR_CAMPAIGNS = 3
# Clip training rates this far from 0 and 1 to keep their log-odds finite.
_CLIP_MARGIN = 0.02


def predict_open_rates(campaigns: DataFrame, cutoff: date) -> DataFrame:
    """Return actual and predicted open rates for raw campaign rows sent on or after `cutoff`.

    A ridge regression of the rate's log-odds on audience, text, send time and size is trained on
    earlier rows. Rows with invalid counts or dates are excluded from both training and scoring.
    """
    sent_at = F.col("send_date")
    opens = F.col("unique_opens")
    delivered = F.col("successful_deliveries")
    tokens = F.concat(
        category_tokens(
            audience=F.upper(F.trim("email_audience")),
            hour=F.hour(sent_at),
            weekday=F.weekday(sent_at.cast("date")),
            size=log2_bucket("total_recipients"),
        ),
        word_tokens("email_subject", "email_title"),
    )
    valid_df = campaigns.filter(
        (sent_at.cast("date") > PLACEHOLDER_DATE)
        & (delivered > 0)
        & opens.between(0, delivered)
    ).withColumn("tokens", tokens)
    before_cutoff = sent_at.cast("date") < cutoff
    rate = F.least(
        F.greatest(safe_divide(opens, delivered), F.lit(_CLIP_MARGIN)),
        F.lit(1 - _CLIP_MARGIN),
    )
    log_odds = F.log(rate / (1 - rate))
    train_df = spill(
        valid_df.filter(before_cutoff).select("tokens", log_odds.alias("label"))
    )

    test_df = valid_df.filter(~before_cutoff)
    if train_count := train_df.count():
        stages = [
            build_token_vectorizer(),
            LinearRegression(
                regParam=_PRIOR_CAMPAIGNS / train_count, standardization=False
            ),
        ]
        test_df = Pipeline(stages=stages).fit(train_df).transform(test_df)
    else:
        test_df = test_df.withColumn("prediction", F.lit(0.0))
    return test_df.select(
        "unique_id",
        sent_at,
        safe_divide(opens, delivered).alias("actual_rate"),
        F.round(1 / (1 + F.exp(-F.col("prediction"))), 6).alias("predicted_rate"),
    )
