"""Author segmentation by audience size and activity."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, lit, log1p

from clipmill.analytics.snapshots import get_current_authors
from clipmill.models.features import SEED, save_and_reload_model
from clipmill.operators.lineage import materialize_and_measure
from clipmill.schemas import CRAWL_ITEMS
from clipmill.sources.tables import Warehouse, read_table

FEATURE_COLUMNS = {
    "followers": "author_meta.fans",
    "followed": "author_meta.following",
    "hearts": "author_meta.heart",
    "posts": "author_meta.video",
}


def segment_authors(warehouse: Warehouse, items: DataFrame, segments: int) -> DataFrame:
    """Return each author's latest complete feature values and k-means ``segment``.

    The features span orders of magnitude, so they are log-transformed and standardised first. The
    saved model includes the scaler and the cluster centres.
    """
    valid_items = items.filter(
        " AND ".join(f"{column} >= 0" for column in FEATURE_COLUMNS.values())
    )
    authors, num_authors = materialize_and_measure(
        get_current_authors(valid_items, **FEATURE_COLUMNS), count("*")
    )
    if not num_authors:
        return authors.withColumn("segment", lit(0))
    features_df = authors.withColumn(
        "logs", array_to_vector(array(*map(log1p, FEATURE_COLUMNS)))
    )
    pipeline = Pipeline(
        stages=[
            StandardScaler(inputCol="logs", outputCol="features", withMean=True),
            KMeans(
                k=segments, predictionCol="segment", maxIter=50, tol=0.01, seed=SEED
            ),
        ]
    )
    model = save_and_reload_model(
        warehouse, "author_segments", pipeline.fit(features_df)
    )
    return model.transform(features_df).select("author_id", *FEATURE_COLUMNS, "segment")


def author_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the crawled authors into six segments."""
    items = read_table(spark, data_dir, CRAWL_ITEMS)
    return segment_authors(Warehouse.scratch(spark), items, segments=6)
