"""Categorise articles with a text classifier trained on the labels that news outlets provide."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    lit,
    nullif,
    struct,
    xxhash64,
)

from gleanery.plans.news.stories import extract_item_words
from gleanery.sinks.reports import write_metrics
from gleanery.sources.lines import repartition_if_small
from gleanery.sources.news import read_news_lines, parse_valid_items
from gleanery.sources.tables import load_table
from gleanery.workspace import (
    materialize_with_metrics,
    n_cores,
    output_folder,
    run_concurrently,
)

HELD_OUT_DAYS = 7

# Words are hashed into this many buckets, which fixes the model size without dropping any words.
NUM_HASH_FEATURES = 1 << 17
# Additive smoothing. Kept well below 1 so that empty buckets do not outweigh the word counts of a small category.
SMOOTHING = 0.1


def get_first_seen_articles(lines: DataFrame) -> DataFrame:
    """Return ``link``, ``file_day``, ``category`` and distinct ``words`` for the first occurrence of each article.

    The language is appended as an extra token, so ``words`` is never empty.
    """
    words = array_append(
        array_distinct(extract_item_words()),
        concat_ws(":", lit("language"), "language"),
    )
    item = struct(
        "file_day",
        "line_id",
        nullif("category", lit("")).alias("category"),
        words.alias("words"),
    )
    items = (
        parse_valid_items(repartition_if_small(lines))
        .filter("link != ''")
        .select("link", item.alias("item"))
    )
    return (
        items.groupBy("link")
        .agg(F.min("item").alias("item"))
        .select("link", "item.*")
        .drop("line_id")
    )


def train_category_model(articles: DataFrame) -> PipelineModel:
    """Fit a naive Bayes model on all words of the labelled articles from `get_first_seen_articles`."""
    label_indexer = StringIndexer(inputCol="category", outputCol="label").fit(articles)
    stages = [
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=NUM_HASH_FEATURES
        ),
        NaiveBayes(smoothing=SMOOTHING),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
        ),
    ]
    # Each task emits a full feature-count vector per category, so cap the partition count at the number of cores.
    return Pipeline(stages=stages).fit(
        label_indexer.transform(articles).coalesce(n_cores(articles.sparkSession))
    )


def load_category_model(target: str) -> PipelineModel:
    """Load the model saved by `categorise_news`."""
    return PipelineModel.load(f"{target}/category_model")


def predict_categories(articles: DataFrame, model: PipelineModel) -> DataFrame:
    """Return ``link``, the original ``category`` and the ``predicted`` category, which depends only on ``words``."""
    return model.transform(articles).select("link", "category", "predicted")


def categorise_news(lines: DataFrame, target: str) -> DataFrame:
    """Train on labelled articles from before the last week and predict categories for the rest.

    Saves the model to ``target/category_model`` and the holdout accuracy to ``target/category_accuracy.json``.
    """
    spark = lines.sparkSession
    age_days = datediff(lines.select(F.max("file_day")).scalar(), "file_day")
    articles = get_first_seen_articles(lines).withColumn(
        "trains", col("category").isNotNull() & (age_days >= HELD_OUT_DAYS)
    )
    articles, training_metrics = materialize_with_metrics(
        articles, n_training=count_if("trains")
    )
    articles_to_predict = articles.filter("NOT trains")
    if not training_metrics["n_training"]:
        return articles_to_predict.select(
            "link", "category", lit(None).cast("string").alias("predicted")
        )

    model = train_category_model(articles.filter("trains"))
    (predictions, holdout_metrics), _ = run_concurrently(
        spark,
        lambda: materialize_with_metrics(
            predict_categories(articles_to_predict, model),
            n_held_out=count("category"),
            accuracy=avg((col("predicted") == col("category")).cast("int")),
        ),
        lambda: model.save(f"{target}/category_model"),
    )
    write_metrics(
        spark, training_metrics | holdout_metrics, f"{target}/category_accuracy.json"
    )
    return predictions


def run_news_categories(spark: SparkSession, source: str, models: str) -> DataFrame:
    """Use a saved model to categorise the articles in the news files matching a path pattern."""
    lines = read_news_lines(spark, source).withColumn("line_id", xxhash64("line"))
    return predict_categories(
        get_first_seen_articles(lines), load_category_model(models)
    )


def news_category_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a classifier on labelled articles and predict categories for recent and unlabelled ones.

    The last week is held out to measure accuracy. Returns ``link``, the outlet's ``category`` and the ``predicted``
    category, and saves the model and its accuracy to the target.
    """
    return categorise_news(
        load_table(spark, data_dir, "rss_lines"), output_folder(spark, target)
    )
