"""Suggest a revenue type for bank credits that the rules leave unclassified."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.tokens import (
    category_tokens,
    log2_bucket,
    build_token_vectorizer,
    word_tokens,
)
from tallyhouse.operators.revenue import (
    STANDARD_RULES,
    BankRules,
    is_credit,
    get_revenue_lines,
)
from tallyhouse.sources.scratch import checkpoint


def suggest_revenue_types(
    bank_df: DataFrame, cutoff: date, rules: BankRules = STANDARD_RULES
) -> DataFrame:
    """Return every revenue credit with a `suggested_type` and its probability as `confidence`.

    A naive Bayes model on the description, memo and bucketed amount is trained on rule-classified
    credits dated before `cutoff`. If there is no training data, both columns are null.
    """
    tokens = F.concat(
        category_tokens(amount=log2_bucket("bank_amount")),
        word_tokens("bank_transaction_name", "bank_memo"),
    )
    credits = (
        get_revenue_lines(bank_df, rules)
        .filter(is_credit())
        .withColumn("tokens", tokens)
    )
    train_df = checkpoint(
        credits.filter(
            F.col("revenue_type").isNotNull() & (F.col("bank_date") < cutoff)
        )
        .groupBy("revenue_type", "tokens")
        .count()
    )

    suggested_type = F.lit(None)
    confidence = F.lit(None)
    if not train_df.isEmpty():
        stages = [
            StringIndexer(inputCol="revenue_type", outputCol="label"),
            build_token_vectorizer(),
            NaiveBayes(weightCol="count", smoothing=0.1),
        ]
        indexer, vectorizer, classifier = Pipeline(stages=stages).fit(train_df).stages
        credits = classifier.transform(vectorizer.transform(credits))
        suggested_type = F.get(F.lit(indexer.labels), F.col("prediction").cast("int"))
        confidence = F.round(F.array_max(vector_to_array(F.col("probability"))), 6)
    return credits.select(
        F.col("bank_date").alias("transaction_date"),
        F.col("bank_transaction_name").alias("transaction_name"),
        F.col("bank_amount").alias("transaction_amount"),
        "revenue_type",
        suggested_type.cast("string").alias("suggested_type"),
        confidence.cast("double").alias("confidence"),
    )
