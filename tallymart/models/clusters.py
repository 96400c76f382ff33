"""Segment customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    expr,
    lit,
    stddev_pop,
)

from tallymart.functions.amounts import money_sum
from tallymart.functions.dates import key_date
from tallymart.plans.star import Star
from tallymart.schema.gold import PURCHASE
from tallymart.session import run_in_parallel, materialize

FEATURES = {
    "recency": "log1p(recency_days)",
    "frequency": "ln(orders)",
    "spend": "ln(total_revenue)",
}

# K-means converges to a local optimum, so run this many initialisations and keep the lowest-cost model.
NUM_INITIALIZATIONS = 4


def build_rfm_profiles(star: Star) -> DataFrame:
    """Return days since last purchase, order count and total revenue per customer with a delivered order line."""
    profiles = materialize(
        star.delivered_baskets("dim_customer")
        .groupBy("customer_unique_id")
        .agg(
            F.max(key_date(PURCHASE.key)).alias("latest"),
            count("*").alias("orders"),
            money_sum("order_total").alias("total_revenue"),
        ),
        "buyer-profiles",
    )
    recency = datediff(profiles.agg(F.max("latest")).scalar(), "latest")
    return profiles.select(
        "customer_unique_id", recency.alias("recency_days"), "orders", "total_revenue"
    )


def cluster_buyers(profiles: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Add a ``cluster`` column by running k-means on the log-transformed, standardised RFM features.

    The fit uses all customers without sampling. Each iteration is a distributed pass that collects only centroid sums.
    """
    log_features = profiles.withColumns(
        {name: expr(formula) for name, formula in FEATURES.items()}
    )
    moments = log_features.agg(
        *(array(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    if not any(stddev for _, stddev in moments):
        return profiles.withColumn("cluster", lit(0))
    scaled = log_features.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(FEATURES, moments, strict=True)
        }
    )
    # Repartition and sort by id so that seeded initialisation doesn't depend on input row order.
    partitioned = scaled.repartition("customer_unique_id").sortWithinPartitions(
        "customer_unique_id"
    )
    features = materialize(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
            partitioned
        ),
        "buyer-points",
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
        return KMeans(
            k=num_clusters,
            seed=seed,
            solver="row",
            maxIter=60,
            tol=2e-3,
            predictionCol="cluster",
        ).fit(features)

    models = run_in_parallel(
        profiles.sparkSession, fit_kmeans, range(NUM_INITIALIZATIONS)
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).select(*profiles.columns, "cluster")
