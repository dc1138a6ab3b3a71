"""Recommend products based on purchases by customers in the same preference cluster.

Clusters (the `taste` column) come from label propagation on the customer-product graph. Each
product starts with its own label, each customer takes the most common label among their purchases,
and each product takes the most common label among its buyers. Every purchase contributes to both
the label vote and its cluster's product ranking. There are no pairwise comparisons, so the cost is
linear in the number of purchases, even for the walk-in account.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.orders import normalised_sku
from tallyhouse.operators.ranking import with_preceding_count
from tallyhouse.sources.scratch import materialize_lookup, spill

_PAGE_SIZE = 16


def recommend_products(
    order_lines: DataFrame, cutoff: date, top_k: int = 5, iterations: int = 1
) -> DataFrame:
    """Recommend up to `top_k` SKUs per customer, excluding those they bought before `cutoff`.

    SKUs are ranked by their number of buyers in the customer's cluster. Global popularity breaks
    ties and fills any remaining slots.
    """
    purchases = spill(
        order_lines.filter((F.col("order_date") < cutoff) & (F.col("quantity") > 0))
        .dropna(subset=["cust_num", "prod_sku"])
        .groupBy("cust_num", normalised_sku())
        .agg(F.count("*").alias("times"))
    )
    popularity = materialize_lookup(
        purchases.groupBy("prod_sku").agg(F.count("*").alias("buyers"))
    )
    customers = materialize_lookup(
        build_customer_preferences(purchases, popularity, iterations)
    )
    rankings = spill(_rank_products_by_preference(purchases, customers, popularity))

    rank_window = Window.partitionBy("cust_num").orderBy("place")
    return (
        _generate_candidates(customers, rankings, top_k)
        .unionByName(purchases, allowMissingColumns=True)
        .groupBy("cust_num", "prod_sku")
        .agg(F.min("place").alias("place"), F.count("times").alias("owned"))
        .filter(F.col("owned") == 0)
        .select(
            "cust_num", F.row_number().over(rank_window).alias("pick_no"), "prod_sku"
        )
        .filter(F.col("pick_no") <= top_k)
    )


def build_customer_preferences(
    purchases: DataFrame, popularity: DataFrame, iterations: int
) -> DataFrame:
    """Return each customer's cluster (`taste`), SKU count (`owned`) and line count (`lines`)."""

    def assign_customer_clusters(products: DataFrame) -> DataFrame:
        votes = purchases.join(products, "prod_sku").groupBy("cust_num", "taste")
        votes = votes.agg(
            F.sum("times").alias("votes"),
            F.max("buyers").alias("buyers"),
            F.count("*").alias("skus"),
        )
        return votes.groupBy("cust_num").agg(
            F.max(F.struct("votes", "buyers", "taste"))["taste"].alias("taste"),
            F.sum("skus").alias("owned"),
            F.sum("votes").alias("lines"),
        )

    customers = assign_customer_clusters(
        popularity.withColumn("taste", F.col("prod_sku"))
    )
    for _ in range(iterations):
        # Split each customer's single vote across their purchases. Decimals keep the sums exact.
        weight = (F.col("times") / F.col("lines")).cast("decimal(7,6)")
        votes = purchases.join(materialize_lookup(customers), "cust_num").groupBy(
            "prod_sku", "taste"
        )
        votes = votes.agg(F.sum(weight).alias("votes"), F.count("*").alias("buyers"))
        products = votes.groupBy("prod_sku").agg(
            F.max(F.struct("votes", "taste"))["taste"].alias("taste"),
            F.sum("buyers").alias("buyers"),
        )
        customers = assign_customer_clusters(materialize_lookup(products))
    return customers


def _rank_products_by_preference(
    purchases: DataFrame, customers: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Rank products within each cluster and concatenate the rankings, indexed by `place`.

    The global popularity ranking comes last and has a null `taste`.
    """
    product_counts = (
        purchases.join(customers, "cust_num")
        .groupBy("taste", "prod_sku")
        .agg(F.count("*").alias("fans"))
        .join(popularity, "prod_sku")
        .unionByName(popularity, allowMissingColumns=True)
    )
    sort_keys = [
        F.asc_nulls_last("taste"),
        F.desc("fans"),
        F.desc("buyers"),
        "prod_sku",
    ]
    return with_preceding_count(product_counts, sort_keys, "place")


def _generate_candidates(
    customers: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Return candidate products from the top of each customer's cluster ranking.

    For a customer who has bought n SKUs, the first n + `top_k` entries contain at least `top_k` new
    ones, so truncating the ranking there does not change the result. Only customers whose cluster
    ranking is shorter than that also need the global ranking as a fallback.
    """
    first, last = F.col("first"), F.col("last")
    bound_exprs = F.min("place").alias("first"), F.max("place").alias("last")
    bounds = materialize_lookup(rankings.groupBy("taste").agg(*bound_exprs))
    global_bounds = bounds.filter(F.isnull("taste")).first() or {"first": 0, "last": 0}

    max_position = first + F.col("owned") + top_k - 1
    cluster_ranges = customers.join(bounds, "taste")
    fallback_customers = cluster_ranges.filter(max_position > last)
    candidate_ranges = cluster_ranges.union(
        fallback_customers.withColumns(
            {key: F.lit(global_bounds[key]) for key in ("first", "last")}
        )
    )
    pages = rankings.groupBy(_page_number(F.col("place")).alias("page")).agg(
        F.collect_list(F.struct("place", "prod_sku")).alias("entries")
    )
    end = F.least(last, max_position)
    return (
        candidate_ranges.withColumn(
            "page", F.explode(F.sequence(_page_number(first), _page_number(end)))
        )
        .join(materialize_lookup(pages), "page")
        .select("*", F.inline("entries"))
        .filter(F.col("place").between(first, end))
        .select("cust_num", "prod_sku", "place")
    )


def _page_number(position: Column) -> Column:
    return F.floor(position / _PAGE_SIZE)
