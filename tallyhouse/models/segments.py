"""Segment customers by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.reports.lifecycle import customer_activity
from tallyhouse.sources.scratch import checkpoint

_RFM_COLUMNS = ("recency_days", "order_count", "total_spend")


def segment_customers(
    order_lines: DataFrame, as_of: date, k: int = 5, seed: int = 7
) -> DataFrame:
    """Return RFM metrics and one of `k` k-means segments for each customer with a dated order.

    Segment 0 has the lowest spend. Metrics are log-transformed and standardised so that a few very
    large accounts don't dominate the clustering.
    """
    customers = checkpoint(
        customer_activity(order_lines)
        .withColumn("recency_days", F.datediff(F.lit(as_of), "last_order_date"))
        .select("cust_num", *_RFM_COLUMNS)
    )
    log_rfm = [F.log1p(F.greatest(name, F.lit(0))) for name in _RFM_COLUMNS]
    stats = customers.select(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in log_rfm)
    ).first()
    if not any(stddev for _, stddev in stats):
        return customers.withColumn("segment", F.lit(0))
    scaled_rfm = [
        (col - mean) / (stddev or 1.0)
        for col, (mean, stddev) in zip(log_rfm, stats, strict=True)
    ]

    train_df = customers.select(array_to_vector(F.array(*scaled_rfm)).alias("features"))
    centroids = (
        KMeans(k=k, seed=seed, maxIter=40, tol=0.01).fit(train_df).clusterCenters()
    )
    distances = F.array(
        *(
            sum(
                (col - float(coord)) ** 2
                for col, coord in zip(scaled_rfm, centroid, strict=True)
            )
            for centroid in sorted(
                centroids, key=lambda centroid: tuple(centroid[::-1])
            )
        )
    )
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return customers.withColumn("segment", nearest_index.cast("int"))
