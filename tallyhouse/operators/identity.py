"""Identity resolution: find the customer accounts that belong to one person or household."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_sum_or_zero
from tallyhouse.operators.components import connected_components
from tallyhouse.sources.scratch import checkpoint, materialize_lookup, spill

MAX_CUSTOMERS_PER_MATCH_KEY = 20


def extract_match_keys(orders: DataFrame) -> DataFrame:
    """Return each customer's distinct match keys: emails, and full names with birth date."""
    text_cols = ("cust_email", "cust_first_name", "cust_last_name")
    email, first_name, last_name = (F.upper(F.trim(col_name)) for col_name in text_cols)
    birth_date = F.col("cust_birth_date").cast("string")
    has_valid_name = ~first_name.isin("", "GUEST") & (last_name != "")
    # The length prefix distinguishes "ANN MARIE" + "LEE" from "ANN" + "MARIE LEE", and the
    # lower-case tag prevents collisions with upper-cased emails.
    person_key = F.concat(
        F.lit("p"),
        F.length(first_name),
        F.lit(":"),
        first_name,
        last_name,
        F.lit(":"),
        birth_date,
    )
    match_keys = F.array(
        F.when(email.contains("@"), email), F.when(has_valid_name, person_key)
    )
    return (
        orders.select("cust_num", "cust_birth_date", *text_cols)
        .distinct()
        .select("cust_num", F.explode(match_keys).alias("mark"))
        .filter(F.col("cust_num").isNotNull() & F.col("mark").isNotNull())
        .distinct()
    )


def build_identity_edges(
    match_keys: DataFrame, max_customers_per_key: int = MAX_CUSTOMERS_PER_MATCH_KEY
) -> DataFrame:
    """Build edges (src, dst) from each customer with a match key to the smallest cust_num sharing it.

    Keys shared by more than `max_customers_per_key` customers are ignored: they are placeholders,
    such as a shop's default email, and do not identify anyone.
    """
    shared_keys = (
        match_keys.groupBy("mark")
        .agg(F.count("*").alias("holders"), F.min("cust_num").alias("dst"))
        .filter(F.col("holders").between(2, max_customers_per_key))
    )
    return match_keys.join(materialize_lookup(shared_keys), "mark").select(
        F.col("cust_num").alias("src"), "dst"
    )


def build_identity_clusters(
    orders: DataFrame, max_customers_per_key: int = MAX_CUSTOMERS_PER_MATCH_KEY
) -> DataFrame:
    """Return each customer with the ID, size and total spend of their identity cluster.

    A cluster is the customers transitively linked by match keys. Its ID is the smallest cust_num.
    """
    edges = build_identity_edges(
        spill(extract_match_keys(orders)), max_customers_per_key
    )
    components = connected_components(edges).withColumnRenamed("node", "cust_num")
    spend = (
        orders.filter(F.col("cust_num").isNotNull())
        .groupBy("cust_num")
        .agg(money_sum_or_zero("order_total").alias("spend"))
    )
    customers = checkpoint(spend.join(components, "cust_num", "left"))
    linked = customers.filter(F.col("component").isNotNull())
    clusters = linked.groupBy("component").agg(
        F.min("cust_num").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        money_sum_or_zero("spend").alias("cluster_spend"),
    )
    singletons = customers.filter(F.col("component").isNull()).withColumns(
        {
            "cluster_id": F.col("cust_num"),
            "cluster_size": F.lit(1),
            "cluster_spend": F.col("spend"),
        }
    )
    all_customers = linked.join(materialize_lookup(clusters), "component").unionByName(
        singletons
    )
    return all_customers.drop("component", "spend")
