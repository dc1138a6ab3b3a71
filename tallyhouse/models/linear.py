"""Generalised linear models that are fitted by Spark ML and scored as plain column expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import checkpoint

# Round weights to mask floating-point differences caused by the summation order across tasks.
_DECIMALS = 6
# Regularisation strength, in pseudo-observations with no effect. Stabilises fits on small datasets.
_PRIOR_ROWS = 1
_INVERSE_LINKS = {"poisson": "exp({})", "binomial": "1 / (1 + exp(-({})))"}


@dataclass(frozen=True)
class LinearModel:
    """A fitted model. `formula` is the SQL scoring expression; constant features have no weight."""

    formula: str
    weights: dict[str, float] = field(default_factory=dict)
    standard_errors: dict[str, float] = field(default_factory=dict)

    def predict(self) -> Column:
        return F.expr(self.formula)


def fit_linear_model(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    family: str,
    ridge: float = 1e-4,
    with_errors: bool = False,
) -> LinearModel:
    """Fit a "poisson" (log link) or "binomial" (logit link) model of `label`.

    If the label or all features are constant, the model predicts the mean label. If the input is
    empty, it predicts 0.
    """
    columns = (label, *features)
    df = checkpoint(df.selectExpr(*(f"double({name}) AS {name}" for name in columns)))
    variance_checks = [f"min({name}) < max({name})" for name in columns]
    row_count, label_mean, label_max, label_varies, *feature_varies = df.selectExpr(
        "count(*)", f"avg({label})", f"max({label})", *variance_checks
    ).first()
    input_cols = [
        name for name, varies in zip(features, feature_varies, strict=True) if varies
    ]
    if not label_varies or not input_cols:
        return LinearModel(_sql_double_literal(label_mean or 0.0))

    # A Poisson fit initialised far below an outlier overshoots and diverges. Spark initialises at
    # 0.1 or more, so scaling the labels to at most 0.1 makes the fit converge from above.
    scale = 10 * label_max if family == "poisson" else 1
    train_df = df.select(
        (F.col(label) / scale).alias("label"),
        array_to_vector(F.array(*input_cols)).alias("features"),
    )
    penalty = ridge + _PRIOR_ROWS / row_count
    model = GeneralizedLinearRegression(family=family, regParam=penalty, tol=1e-3).fit(
        train_df
    )

    weights = {
        name: round(float(weight), _DECIMALS)
        for name, weight in zip(input_cols, model.coefficients, strict=True)
    }
    terms = [_sql_double_literal(model.intercept + math.log(scale))]
    terms += [
        f"{_sql_double_literal(weight)} * {name}" for name, weight in weights.items()
    ]
    std_errors = zip(
        input_cols, model.summary.coefficientStandardErrors if with_errors else []
    )
    return LinearModel(
        _INVERSE_LINKS[family].format(" + ".join(terms)),
        weights,
        {name: std_error / math.sqrt(scale) for name, std_error in std_errors},
    )


def _sql_double_literal(number: float) -> str:
    return f"{number:.{_DECIMALS}f}D"
