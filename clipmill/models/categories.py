"""Predict an author's category from the words and hashtags of their videos."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    lit,
    pmod,
    replace,
    when,
)

from clipmill.functions.hashtags import extract_caption_terms
from clipmill.models.evaluation import report_metrics
from clipmill.models.features import save_and_reload_model
from clipmill.operators.lineage import materialize_and_measure
from clipmill.schemas import DIM_AUTHORS, DIM_VIDEOS
from clipmill.sources.tables import Warehouse, read_table

TERM_BUCKETS = 2**16
HOLDOUT_MODULUS = 5


def hash_author_terms(videos: DataFrame) -> DataFrame:
    """Collect each author's distinct hashed terms, at most ``TERM_BUCKETS`` per author."""
    tags = concat(lit("#"), replace("hashtag_list", lit(","), lit("#")))
    terms = extract_caption_terms(concat_ws(" ", "text_content", tags))
    return (
        videos.filter("author_id IS NOT NULL")
        .select("author_id", explode(terms).alias("term"))
        .select("author_id", pmod(F.hash("term"), lit(TERM_BUCKETS)).alias("bucket"))
        .distinct()
        .groupBy("author_id")
        .agg(collect_list("bucket").alias("terms"))
    )


def predict_categories(
    warehouse: Warehouse, authors: DataFrame, videos: DataFrame
) -> DataFrame:
    """Train a naive Bayes model and return each author's predicted category and confidence.

    A fifth of the labelled authors are held out and used only to measure accuracy.
    """
    known_category = col("known_category")
    split = (
        when(known_category.isNull(), "unlabelled")
        .when(col("author_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    examples, train_count = materialize_and_measure(
        authors.select("author_id", col("author_category").alias("known_category"))
        .join(hash_author_terms(videos), "author_id", "left")
        .select(
            "author_id",
            split.alias("split"),
            known_category,
            coalesce("terms", array()).alias("terms"),
        ),
        count_if(col("split") == "train"),
    )
    if not train_count:
        return examples.drop("terms").selectExpr(
            "*", "string(NULL) AS predicted_category", "double(NULL) AS confidence"
        )

    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="category", outputCol="label"),
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=TERM_BUCKETS,
                binary=True,
            ),
            NaiveBayes(smoothing=0.1),
        ]
    )
    train_df = examples.filter("split = 'train'").withColumn("category", known_category)
    model = save_and_reload_model(warehouse, "author_category", pipeline.fit(train_df))
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_category",
        labels=model.stages[0].labels,
    )
    predictions = label_decoder.transform(model.transform(examples)).select(
        "author_id",
        "split",
        known_category,
        "predicted_category",
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )
    is_correct = (col("predicted_category") == known_category).cast("int")
    report_metrics(
        warehouse,
        "author_category",
        predictions.filter("split = 'test'"),
        accuracy=avg(is_correct),
    )
    return predictions


def author_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing author categories with a model trained on the hand-labelled authors."""
    authors = read_table(spark, data_dir, DIM_AUTHORS)
    videos = read_table(spark, data_dir, DIM_VIDEOS)
    return predict_categories(Warehouse.scratch(spark), authors, videos)
