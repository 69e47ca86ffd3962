"""Cluster video ads into segments with similar performance."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.ratios import named_ratios
from adtally.functions.sums import sum_columns_or_zero
from adtally.schemas import THRUPLAYS_COLUMN, VIDEO_VIEWS_COLUMN
from adtally.workspace import cached, checkpoint_dataframe, run_concurrently

FEATURES = ("cvr", "view_rate", "completion_rate")


def cluster_video_ads(
    ad_days: DataFrame,
    num_segments: int = 4,
    min_impressions: int = 1000,
    num_runs: int = 3,
) -> DataFrame:
    """Cluster video ads with at least ``min_impressions`` using k-means on their standardized :data:`FEATURES`.

    K-means can converge to a poor local optimum, so it is fitted with ``num_runs`` different seeds and the
    model with the lowest training cost is used.
    """
    ads = checkpoint_dataframe(
        ad_days.groupBy("ad_id")
        .agg(
            *sum_columns_or_zero(
                "impressions", "clicks", VIDEO_VIEWS_COLUMN, THRUPLAYS_COLUMN
            )
        )
        .where(
            f"impressions >= {min_impressions:d} AND impressions > 0 AND {VIDEO_VIEWS_COLUMN} > 0"
        )
        .select("ad_id", *named_ratios(*FEATURES))
    )
    if ads.isEmpty():
        return ads.withColumn("segment", F.lit(0))

    assembled = ads.withColumn("raw", array_to_vector(F.array(*FEATURES)))
    scaled = (
        StandardScaler(withMean=True, inputCol="raw", outputCol="features")
        .fit(assembled)
        .transform(assembled)
    )
    # The default solver fails when there are fewer distinct points than segments.
    estimators = [
        KMeans(
            k=num_segments,
            seed=seed,
            solver="row",
            maxIter=50,
            tol=0.01,
            predictionCol="segment",
        )
        for seed in range(num_runs)
    ]
    with cached(scaled.select("features")) as features:
        models = run_concurrently(
            ads.sparkSession,
            *(partial(estimator.fit, features) for estimator in estimators),
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*ads.columns, "segment")
