"""Tests that evaluate models on holdout data and check that it does not leak into training."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy
import pandas
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.dates import DateRange
from tallyhouse.models.attribution import BASELINE, CHANNELS, attribute_revenue
from tallyhouse.models.churn import predict_churn
from tallyhouse.models.forecast import forecast_revenue
from tallyhouse.models.linear import fit_linear_model
from tallyhouse.models.open_rate import predict_open_rates
from tallyhouse.models.recommendations import recommend_products
from tallyhouse.models.revenue_types import suggest_revenue_types
from tallyhouse.models.segments import segment_customers
from tallyhouse.queries import models
from tallyhouse.queries.layers import Layers
from tallyhouse.sources.schemas import CLEANED_SCHEMAS, DATE, INT, STRING, build_schema
from tests.support import (
    assert_matches_sql,
    assert_no_cross_join,
    connect_duckdb,
    make_table_from_tuples,
    shown,
)

FORECAST_QUARTER = DateRange(date(2025, 10, 1), date(2025, 12, 31))
TRAINING_CUTOFF = date(2025, 8, 15)
CUTOFF_SQL = f"DATE '{TRAINING_CUTOFF}'"
REVENUE_COLUMNS = "transaction_date transaction_amount revenue_type"


def to_pandas(df) -> pandas.DataFrame:
    return pandas.DataFrame(df.collect(), columns=df.columns)


def roc_auc(scores: pandas.Series, labels: pandas.Series) -> float:
    mean_rank = scores.rank()[labels].mean()
    return (mean_rank - (labels.sum() + 1) / 2) / (~labels).sum()


def test_segments_have_low_within_cluster_variance(spark, small):
    customers = to_pandas(models.customer_segments(spark, small))
    features = numpy.log1p(customers.iloc[:, 1:4].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)

    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.total_spend.is_monotonic_increasing
    )
    assert (
        squared_distances[features.index, customers.segment].sum()
        <= 0.4 * (features.values**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.9


def test_churn_scores_beat_constant_baseline_without_leakage(spark, small):
    scored = models.customer_churn_scores(spark, small)
    expected_sql = f"""
        SELECT cust_num,
               {CUTOFF_SQL} - max(order_date) FILTER (order_date < {CUTOFF_SQL}) AS recency_days,
               NOT bool_or(order_date BETWEEN {CUTOFF_SQL} AND DATE '2026-08-14') AS lapsed
        FROM order_details WHERE cust_num IS NOT NULL GROUP BY ALL HAVING recency_days > 0"""
    assert_matches_sql(scored.drop("churn_score"), expected_sql, small)

    pdf = to_pandas(scored)
    recency_auc = roc_auc(pdf.recency_days, pdf.lapsed)
    assert roc_auc(pdf.churn_score, pdf.lapsed) >= recency_auc - 0.02
    assert ((pdf.churn_score - pdf.lapsed) ** 2).mean() <= 0.8 * pdf.lapsed.var(ddof=0)

    train_df = (
        Layers(spark, small).silver("order_details").where(f"order_date < {CUTOFF_SQL}")
    )
    scored_without_holdout = predict_churn(train_df.repartition(3), TRAINING_CUTOFF)
    assert shown(scored_without_holdout, "cust_num churn_score") == shown(
        scored, "cust_num churn_score"
    )


def test_forecast_beats_baseline_without_leakage(spark, medium):
    forecast = models.revenue_forecast(spark, medium)
    pdf = to_pandas(forecast).astype({"actual_revenue": float})
    errors = (
        pdf[["forecast_revenue", "baseline_revenue"]]
        .sub(pdf.actual_revenue, axis=0)
        .abs()
    )
    assert len(pdf) == 276
    assert errors.forecast_revenue.sum() <= 0.85 * errors.baseline_revenue.sum()

    layers = Layers(spark, medium)
    train_df = layers.silver("revenue").where(
        F.col("transaction_date") < FORECAST_QUARTER.first
    )
    forecast_without_holdout = forecast_revenue(
        train_df, layers.dim_date(), FORECAST_QUARTER
    )
    assert shown(forecast_without_holdout.drop("actual_revenue")) == shown(
        forecast.drop("actual_revenue")
    )

    last_year = train_df.where(
        "revenue_type = 'Events' AND transaction_date >= DATE '2024-10-01'"
    )
    expected = float(last_year.agg(F.sum("transaction_amount")).first()[0]) / 365
    assert (
        pdf[pdf.revenue_type == "Events"].baseline_revenue.tolist() == [expected] * 92
    )


def test_poisson_fit_handles_extreme_outlier(spark):
    revenue_expr = "if(id = 700, 1e10, id % 3 * 50) AS takings"
    train_df = spark.range(2000).selectExpr(
        "int(id % 7 = 0) AS sunday", "id / 365 AS trend", revenue_expr
    )
    model = fit_linear_model(train_df, ["sunday", "trend"], "takings", "poisson")
    assert train_df.agg(F.sum(model.predict())).first()[0] == pytest.approx(
        1e10, rel=0.01
    )


def test_recommendations_match_reference_and_beat_popularity_baseline(spark, small):
    purchases = connect_duckdb(small).execute(f"""
        SELECT cust_num, upper(rtrim(prod_sku, ' ')), order_date < {CUTOFF_SQL} FROM order_details
        WHERE quantity > 0 AND COLUMNS('cust_num|prod_sku|order_date') IS NOT NULL""")
    train = defaultdict(Counter)
    holdout = defaultdict(Counter)
    for customer, sku, is_train in purchases.fetchall():
        (train if is_train else holdout)[customer][sku] += 1
    buyer_counts = Counter(sku for sku_counts in train.values() for sku in sku_counts)
    skus_by_popularity = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))

    def assign_customer_clusters(product_clusters: dict) -> dict:
        customer_clusters = {}
        for customer, sku_counts in train.items():
            votes, max_buyer_counts = Counter(), Counter()
            for sku, count in sku_counts.items():
                votes[product_clusters[sku]] += count
                max_buyer_counts |= {product_clusters[sku]: buyer_counts[sku]}
            customer_clusters[customer] = max(
                votes,
                key=lambda cluster: (
                    votes[cluster],
                    max_buyer_counts[cluster],
                    cluster,
                ),
            )
        return customer_clusters

    cluster_weights = defaultdict(Counter)
    for customer, cluster in assign_customer_clusters(
        {sku: sku for sku in buyer_counts}
    ).items():
        line_count = train[customer].total()
        for sku, count in train[customer].items():
            cluster_weights[sku][cluster] += (2_000_000 * count + line_count) // (
                2 * line_count
            )
    customer_clusters = assign_customer_clusters(
        {sku: max(zip(v.values(), v))[1] for sku, v in cluster_weights.items()}
    )
    cluster_buyer_counts = defaultdict(Counter)
    for customer, sku_counts in train.items():
        cluster_buyer_counts[customer_clusters[customer]].update(sku_counts.keys())

    recs_by_customer = defaultdict(list)
    recommendations = models.product_recommendations(spark, small)
    assert_no_cross_join(recommendations)
    for customer, rank, sku in shown(recommendations):
        recs_by_customer[customer].append(sku)
        assert rank == len(recs_by_customer[customer])
    assert recs_by_customer.keys() == train.keys()

    hits = Counter()
    for customer, recommended_skus in recs_by_customer.items():
        candidates = [sku for sku in skus_by_popularity if sku not in train[customer]]
        assert (
            recommended_skus
            == sorted(
                candidates,
                key=lambda sku: -cluster_buyer_counts[customer_clusters[customer]][sku],
            )[:5]
        )
        hits["model"] += any(sku in holdout[customer] for sku in recommended_skus)
        hits["popularity"] += any(sku in holdout[customer] for sku in candidates[:5])
    assert hits["model"] > 1.3 * hits["popularity"]


def test_recommends_fewer_than_five_only_when_candidates_are_exhausted(spark):
    skus_by_customer = {1: "ABCDEFG", 2: "ABCDE", 3: "H", 4: "ABCDEFGH"}
    lines = [
        (customer, sku, 1, "2024-01-01")
        for customer, skus in skus_by_customer.items()
        for sku in skus
    ]
    excluded_lines = [
        (5, "X", -1, "2024-01-01"),
        (6, "Y", 1, None),
        (None, "Z", 1, "2024-01-01"),
    ]
    columns = "cust_num prod_sku quantity order_date"
    orders = make_table_from_tuples(
        spark, "order_details", columns, *lines, *excluded_lines
    )
    recommendations = shown(recommend_products(orders, TRAINING_CUTOFF))
    assert (
        " ".join(f"{cust_num}{sku}" for cust_num, _, sku in recommendations)
        == "1H 2F 2G 2H 3A 3B 3C 3D 3E"
    )


def test_suggested_revenue_types_agree_with_rules_on_holdout(spark, medium):
    pdf = to_pandas(models.suggest_revenue_types(spark, medium))
    assert pdf.suggested_type.notna().all() and pdf.confidence.between(0, 1).all()
    holdout = pdf[pdf.transaction_date.fillna(date.min) >= TRAINING_CUTOFF]
    agreement = (
        (holdout.suggested_type == holdout.revenue_type)
        .groupby(holdout.revenue_type)
        .mean()
    )
    assert len(agreement) == 3 and agreement.min() >= 0.85

    near_misses = pdf[pdf.transaction_name == "ELECTRONIC DEPOSIT AIRBNB"]
    assert near_misses.revenue_type.isna().all()
    assert (near_misses.suggested_type == "Hospitality").mean() > 0.95


def test_open_rate_model_beats_mean_baseline_without_leakage(spark, small):
    predictions = models.campaign_open_rate_model(spark, small)
    pdf = to_pandas(predictions)
    [(mean_rate,)] = connect_duckdb(small).execute(f"""
        SELECT avg(unique_opens / successful_deliveries) FROM email_campaigns
        WHERE send_date >= DATE '1900-01-02' AND send_date < {CUTOFF_SQL} AND successful_deliveries > 0
          AND unique_opens BETWEEN 0 AND successful_deliveries""").fetchall()
    mae = (pdf.predicted_rate - pdf.actual_rate).abs().mean()
    assert len(pdf) > 100 and mae <= 0.6 * (pdf.actual_rate - mean_rate).abs().mean()

    train_only_opens = F.expr(f"if(date(send_date) < {CUTOFF_SQL}, unique_opens, 0)")
    campaigns = (
        Layers(spark, small)
        .raw("email_campaigns")
        .withColumn("unique_opens", train_only_opens)
    )
    predictions_without_holdout = predict_open_rates(campaigns, TRAINING_CUTOFF)
    assert set(shown(predictions.drop("actual_rate"))) <= set(
        shown(predictions_without_holdout.drop("actual_rate"))
    )


def test_large_subject_vocabulary_does_not_displace_audience_features(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=8)) for _ in range(1500)]
    opens_by_audience = {f"audience {i}": rng.randrange(50, 800) for i in range(200)}
    campaign_rows = [
        (
            day,
            audience,
            " ".join(rng.sample(vocabulary, 25)),
            1000,
            opens_by_audience[audience],
        )
        for day in ["2025-01-01"] * 30 + ["2026-01-01"]
        for audience in opens_by_audience
    ]
    columns = (
        "send_date email_audience email_subject successful_deliveries unique_opens"
    )
    campaigns = make_table_from_tuples(
        spark, "email_campaigns", columns, *campaign_rows
    )
    pdf = to_pandas(predict_open_rates(campaigns, TRAINING_CUTOFF))
    mae = (pdf.predicted_rate - pdf.actual_rate).abs().mean()
    assert mae <= 0.3 * (pdf.actual_rate - pdf.actual_rate.mean()).abs().mean()


def test_poisson_fit_learns_from_small_training_set(spark):
    sales_expr = "10 + id % 2 * 90 AS sales"
    train_df = spark.range(6).selectExpr(
        "id % 2 AS busy", "id / 365 AS trend", sales_expr
    )
    model = fit_linear_model(train_df, ["busy", "trend"], "sales", "poisson")
    assert model.weights["busy"] > 0.5 > abs(model.weights["trend"])


def test_attribution_recovers_simulated_effects(spark, tiny):
    dim_date = Layers(spark, tiny).dim_date().where("year BETWEEN 2021 AND 2024")
    days = to_pandas(dim_date.orderBy("date_key"))
    rng = numpy.random.default_rng(6)
    reach = {name: rng.integers(0, 900, len(days)) for name in CHANNELS}
    true_effects = {
        "email": 0.2,
        "facebook": 0.1,
        "instagram": 0.0,
        "special_events": 0.5,
    }
    exposures = {
        name: numpy.log2(1 + daily_reach / daily_reach.mean())
        for name, daily_reach in reach.items()
    }
    exposures["special_events"] = days.special_event.notna()
    baseline_revenue = 1000 * numpy.exp(
        days.index / 2000 + 0.4 * (days.is_weekend == "Yes")
    )
    log_lift = sum(true_effects[name] * exposures[name] for name in true_effects)
    amounts = (
        baseline_revenue * numpy.exp(log_lift) * rng.normal(1, 0.05, len(days))
    ).round(2)

    def make_daily_table(schema, columns: str, values, *constants):
        rows = (
            (day, value, *constants)
            for day, value in zip(days.date_key, values.tolist())
        )
        return make_table_from_tuples(spark, schema, columns, *rows)

    social_schema = build_schema(metric_date=DATE, reach=INT, channel=STRING)
    facebook, instagram = (
        make_daily_table(social_schema, "metric_date reach channel", reach[name], name)
        for name in ("facebook", "instagram")
    )
    attribution = attribute_revenue(
        make_daily_table(
            CLEANED_SCHEMAS["revenue"], REVENUE_COLUMNS, amounts, "Retail"
        ),
        make_daily_table(
            CLEANED_SCHEMAS["email_campaigns"],
            "send_date successful_deliveries",
            reach["email"],
        ),
        facebook.union(instagram),
        dim_date,
        carry_over_days=1,
    )
    attribution = to_pandas(attribution).set_index("source").astype(float)
    for name, effect in true_effects.items():
        assert (
            abs(attribution.effect[name] - effect)
            < 4 * attribution.standard_error[name]
            < 0.03
        )
    assert attribution.attributed_revenue.sum() == pytest.approx(
        amounts.sum(), abs=0.05
    )
    assert attribution.attributed_revenue[BASELINE] == pytest.approx(
        baseline_revenue.sum(), rel=0.03
    )


def test_models_handle_minimal_training_data(spark, tiny):
    lines = [
        (1, 1, "2025-08-01", 5),
        (2, 2, "2025-08-01", 5),
        (3, None, "2023-01-01", -5),
    ]
    orders = make_table_from_tuples(
        spark, "order_details", "cust_num order_num order_date order_total", *lines
    )
    segments = shown(segment_customers(orders, TRAINING_CUTOFF), "cust_num segment")
    assert segments == [(1, 1), (2, 1), (3, 0)]
    assert (
        to_pandas(predict_churn(orders, TRAINING_CUTOFF))
        .churn_score.between(0, 1)
        .sum()
        == 3
    )

    campaign_rows = [
        ("2025-01-01", 10, 4),
        ("2026-01-01", 10, 9),
        ("2026-01-01", 10, 11),
    ]
    columns = "send_date successful_deliveries unique_opens"
    campaigns = make_table_from_tuples(
        spark, "email_campaigns", columns, *campaign_rows
    )
    [(rate,)] = shown(predict_open_rates(campaigns, TRAINING_CUTOFF), "predicted_rate")
    assert rate == pytest.approx(0.4, abs=0.02)

    credits = [("2025-01-01", "CREDIT", "EVENTBRITE", 5), (None, "credit", None, -1)]
    columns = "bank_date bank_transaction bank_transaction_name bank_amount"
    transactions = make_table_from_tuples(spark, "bank_transactions", columns, *credits)
    suggestions = suggest_revenue_types(transactions, TRAINING_CUTOFF)
    assert shown(suggestions, "suggested_type") == [("Events",)] * 2
    assert (
        shown(suggest_revenue_types(transactions, date(2020, 1, 1)), "confidence")
        == [(None,)] * 2
    )

    layers = Layers(spark, tiny)
    sales = [("2025-09-28", 5, "Retail"), ("2025-09-30", 900, "Retail")]
    revenue = make_table_from_tuples(
        spark,
        CLEANED_SCHEMAS["revenue"],
        REVENUE_COLUMNS,
        *sales,
        ("2025-09-01", -5, "Events"),
    )
    forecast = to_pandas(forecast_revenue(revenue, layers.dim_date(), FORECAST_QUARTER))
    assert forecast.forecast_revenue.between(0, 900).sum() == 276
    sources = layers.silver("email_campaigns"), layers.social_days(), layers.dim_date()
    attributed_revenue = to_pandas(
        attribute_revenue(revenue, *sources)
    ).attributed_revenue
    assert float(attributed_revenue.sum()) == pytest.approx(900, abs=0.05)
