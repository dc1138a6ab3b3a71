"""Measure the risk of re-identifying customers in shared data from their quasi-identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import safe_divide
from tallyhouse.functions.text import normalize_text_key


def reidentification_risk(customers_df: DataFrame, k: int = 5) -> DataFrame:
    """Count customers who are unique or in a group smaller than `k`, per quasi-identifier set.

    Shows which attributes must be masked or generalized to achieve `k`-anonymity. Null is treated
    as a value of its own.
    """
    birth_date = F.col("cust_birth_date")
    birth_year = F.year("cust_birth_date")
    quasi_identifiers = {
        "birth date, ZIP": [birth_date, F.col("cust_zip")],
        "birth date": [birth_date],
        "birth year, city, state": [
            birth_year,
            normalize_text_key("cust_city"),
            normalize_text_key("cust_state"),
        ],
        "birth year, state": [birth_year, normalize_text_key("cust_state")],
    }
    identifier_structs = [
        F.struct(
            F.lit(name).alias("known_details"),
            F.array(*(column.cast("string") for column in columns)).alias("values"),
        )
        for name, columns in quasi_identifiers.items()
    ]
    group_size = F.col("count")
    return (
        customers_df.select(F.inline(F.array(*identifier_structs)))
        .groupBy("known_details", "values")
        .count()
        .groupBy("known_details")
        .agg(
            F.sum(group_size).alias("customers"),
            F.count_if(group_size == 1).alias("unique_customers"),
            F.sum(F.when(group_size < k, group_size).otherwise(0)).alias(
                "exposed_customers"
            ),
        )
        .withColumn("exposed_share", safe_divide("exposed_customers", "customers"))
    )
