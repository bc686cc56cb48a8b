"""Match reposts to their original tweets.

The same text may be posted or reposted millions of times, so this module avoids many-to-many joins between posts
and reposts and never sorts a cascade in a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    collect_set,
    explode,
    lit,
    lower,
    posexplode,
    regexp_extract,
    struct,
    when,
)

from gleanery.functions.text import fingerprint
from gleanery.operators.joins import lookup_join
from gleanery.operators.sequences import with_running_total
from gleanery.sources.tables import load_table
from gleanery.workspace import materialize

SCREEN_NAME_PATTERN = "[A-Za-z0-9_]+"
REPOST_PATTERN = rf"(?s)^RT @({SCREEN_NAME_PATTERN}): (.*)"


def _extract_postings(tweets: DataFrame) -> DataFrame:
    """Return each tweet's ``time`` with one row per ``message`` it posts or reposts.

    ``message`` is a hash of the lower-cased author name and the text. ``source_name`` is set only on repost rows.
    """
    name = col("author.screen_name")
    text = col("text")
    post_hash = when(
        name.rlike(rf"^{SCREEN_NAME_PATTERN}\z") & text.isNotNull(),
        fingerprint(lower(name).alias("name"), text),
    )
    per_tweet = tweets.groupBy("tweet_id").agg(
        F.min("created_ms").alias("time"),
        collect_set(post_hash).alias("messages"),
        F.min(when(text.rlike(REPOST_PATTERN), text)).alias("repost"),
    )
    source, body = (regexp_extract("repost", REPOST_PATTERN, group) for group in (1, 2))
    source_hash = when(
        col("repost").isNotNull(),
        fingerprint(lower(source).alias("name"), body.alias("text")),
    )
    messages = posexplode(array_prepend("messages", source_hash)).alias(
        "place", "message"
    )
    source_name = when(col("place") == 0, source).alias("source_name")
    return (
        per_tweet.select("*", messages)
        .filter("message IS NOT NULL")
        .select("tweet_id", "time", "message", source_name)
    )


def build_repost_cascades(tweets: DataFrame) -> DataFrame:
    """Match each repost to its original: the latest other tweet with the cited author and text as of the repost time.

    Posts of each message are numbered by a running count in time order. The original is the post whose number
    equals the running count at the repost, or the previous post if that would match the repost to itself.
    """
    postings = materialize(_extract_postings(tweets))
    reposts = postings.filter("source_name IS NOT NULL")
    repost_counts = materialize(reposts.groupBy("message").count())
    candidates = lookup_join(postings, repost_counts, ["message"], "left_semi", "count")
    is_repost = col("source_name").isNotNull()
    sequenced = with_running_total(
        candidates,
        ["message"],
        ["time", is_repost, "tweet_id"],
        (~is_repost).cast("long"),
    )
    sequenced = materialize(sequenced.withColumnRenamed("running_total", "number"))

    originals = sequenced.filter(~is_repost).select(
        "message", "number", struct("time", "tweet_id").alias("original")
    )
    repost_keys = sequenced.filter(is_repost).withColumn(
        "number", explode(array("number", col("number") - 1))
    )
    matched_reposts = (
        lookup_join(repost_keys, originals, ["message", "number"])
        .filter("original.tweet_id != tweet_id")
        .groupBy("tweet_id", "time")
        .agg(F.max("original").alias("original"))
        .selectExpr(
            "tweet_id",
            "time",
            "original.tweet_id AS original_id",
            "time - original.time AS delay_ms",
        )
    )
    ranked_reposts = with_running_total(
        materialize(matched_reposts), ["original_id"], ["time", "tweet_id"], lit(1)
    )
    return reposts.join(ranked_reposts, "tweet_id", "left").selectExpr(
        "tweet_id",
        "source_name",
        "original_id",
        "delay_ms",
        "running_total AS repost_no",
        "total AS n_reposts",
    )


def tweet_repost_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reposts ("RT @name: text") to their originals to measure how far and how fast tweets spread.

    Returns each repost's ``tweet_id`` and ``source_name``. If the original is in the archive, also returns
    ``original_id``, the ``delay_ms`` since it was posted, and the position ``repost_no`` among its ``n_reposts``.
    """
    return build_repost_cascades(load_table(spark, data_dir, "tweets"))
