"""Pseudonymize customer identities and locations deterministically using a secret salt."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.hashing import salted_hash, salted_bucket
from tallyhouse.operators.customers import extract_email_suffix, is_guest
from tallyhouse.operators.ranking import with_preceding_count
from tallyhouse.sources.scratch import MaterializedLookup

PII_COLUMNS = ("cust_first_name", "cust_last_name", "cust_email")


def pseudonymize(orders: DataFrame, salt: str) -> DataFrame:
    """Replace names and emails with placeholders derived only from the salt and cust_num.

    Nulls, the first name Guest and the email suffix type are preserved, so the customer dimension
    rules give the same result for every order line.
    """
    first_name, last_name, email = (F.col(name) for name in PII_COLUMNS)
    digest = F.col("_digest")
    # Last name and email each use 112 bits of the hash, so the collision risk is negligible.
    placeholders = {
        "cust_first_name": F.when(is_guest(first_name), first_name).when(
            first_name.isNotNull(), F.concat(F.lit("First-"), digest.substr(1, 8))
        ),
        "cust_last_name": F.when(
            last_name.isNotNull(), F.concat(F.lit("Last-"), digest.substr(9, 28))
        ),
        "cust_email": F.when(
            email.isNotNull(),
            F.concat(
                digest.substr(37, 28),
                F.lit("@example"),
                F.coalesce(extract_email_suffix(email), F.lit(".invalid")),
            ),
        ),
    }
    return (
        orders.withColumn("_digest", salted_hash(salt, "customer", F.col("cust_num")))
        .withColumns(placeholders)
        .drop("_digest")
    )


def randomize_locations(
    df: DataFrame, location_pool: DataFrame, salt: str
) -> DataFrame:
    """Set place_id, cust_city, cust_state and cust_zip from one pool location per cust_num.

    The assignment is independent of the real address. Rows with a null cust_num get a null location.
    """
    locations = MaterializedLookup(
        with_preceding_count(location_pool, ["place_id"], "_slot")
    )
    if not locations.count:
        raise ValueError("the location pool is empty")
    cust_num = F.col("cust_num")
    bucket = F.when(
        cust_num.isNotNull(), salted_bucket(salt, "place", cust_num, locations.count)
    )
    column_mapping = {
        "place_city": "cust_city",
        "place_state": "cust_state",
        "place_zip": "cust_zip",
    }
    return (
        df.drop(*column_mapping.values())
        .withColumn("_slot", bucket)
        .join(locations.for_join.withColumnsRenamed(column_mapping), "_slot", "left")
        .drop("_slot")
    )
