"""Pattern mining, graph ranking and learned models over paths and engagement."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler, Word2Vec
from pyspark.ml.fpm import PrefixSpan
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail import schema
from shoptrail.operators import engagement as E
from shoptrail.operators import paths as P
from shoptrail.operators import timeline
from shoptrail.operators.ranking import global_row_number
from shoptrail.plans.common import section_events, track_events, user_events
from shoptrail.plans.path_reports import product_transition_probabilities
from shoptrail.session import checkpoint_dir, materialize
from shoptrail.sources import tables
from shoptrail.functions.times import utc_day


# ---- sequential patterns ---------------------------------------------------

def frequent_view_sequences(spark: SparkSession, tables_dir: str, min_support: float = 0.005,
                            max_length: int = 5) -> DataFrame:
    """Product sequences (1 to ``max_length`` ids, gaps allowed) contained in at
    least ceil(min_support x P) of the P section path occurrences.

    Runs Spark's distributed PrefixSpan over the paths' product ids (null ids
    removed, cart flag ignored); each path is a sequence of one-id itemsets.
    """
    paths = P.section_paths(section_events(spark, tables_dir))
    seqs = paths.select(
        F.transform(F.filter(F.col("steps"), lambda s: s["product_id"].isNotNull()), lambda s: F.array(s["product_id"])).alias("sequence")
    )
    seqs = materialize(seqs)
    miner = PrefixSpan(minSupport=min_support, maxPatternLength=max_length, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(seqs)
    return found.select(F.flatten("sequence").alias("sequence"), F.col("freq").cast("long").alias("support"))


# ---- graph ranking ---------------------------------------------------------

_ROWS_PER_PARTITION = 1_000_000


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10, max_iterations: int = 300,
             steps_per_checkpoint: int = 10) -> DataFrame:
    """PageRank over weighted edges ``(src, dst, weight)`` whose weights per source sum to 1.

    rank(b) = (1 - d) / M + d * (sum over a of rank(a) * weight(a, b) + D / M), where D is the
    rank held by nodes without outgoing edges.  Because that dangling rank is
    spread uniformly, like the teleport term, the rank vector is the solution
    of x = (1 - d) / M + d * W'x scaled to sum 1.  Iterating that system needs no
    global sum per step: each step is one join of the edge table with the
    current vector and one aggregation by destination.  Steps are chained
    ``steps_per_checkpoint`` at a time, then the vector is checkpointed (which
    keeps the plan short) and the total change since the last checkpoint is
    checked against ``tolerance``.  Running out of steps is an error.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    # One partition per million rows: a small graph runs each step as one task,
    # a large one keeps its parallelism.
    edges = edges.select("src", "dst", "weight").checkpoint(eager=True)
    edges = edges.repartition(max(1, math.ceil(edges.count() / _ROWS_PER_PARTITION)), "src").checkpoint(eager=True)
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.checkpoint(eager=True)
    m = nodes.count()
    nodes = nodes.repartition(max(1, math.ceil(m / _ROWS_PER_PARTITION)), "node").checkpoint(eager=True)
    if m == 0:
        return nodes.select(F.col("node").alias("product_id"), F.lit(None).cast("double").alias("rank"))
    teleport = (1.0 - damping) / m
    x = nodes.select("node", F.lit(1.0 / m).alias("x"))
    done = 0
    while done < max_iterations:
        cur = x
        for _ in range(steps_per_checkpoint):
            flow = edges.join(cur.select(F.col("node").alias("src"), "x"), "src").groupBy(F.col("dst").alias("node")).agg(
                F.sum(F.col("x") * F.col("weight")).alias("inflow")
            )
            cur = nodes.join(flow, "node", "left").select(
                "node", (F.lit(teleport) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("x")
            )
        cur = cur.checkpoint(eager=True)
        done += steps_per_checkpoint
        delta = cur.join(x.withColumnRenamed("x", "_old"), "node").agg(F.sum(F.abs(F.col("x") - F.col("_old")))).first()[0]
        x = cur
        if delta < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta:g} after {done} steps; allow more steps or a larger tolerance")
    total = x.agg(F.sum("x")).first()[0]
    return x.select(F.col("node").alias("product_id"), (F.col("x") / F.lit(total)).alias("rank"))


def product_transition_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of products in the browse-transition graph (PageRank, damping 0.85)."""
    probs = product_transition_probabilities(spark, tables_dir)
    edges = probs.select(F.col("from_product_id").alias("src"), F.col("to_product_id").alias("dst"), F.col("probability").alias("weight"))
    return pagerank(edges)


# ---- recommendations -------------------------------------------------------

def implicit_feedback_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` products per user that the user has not engaged with, from implicit-feedback ALS.

    Confidence comes from the stored counters plus this week's counts; a
    view weighs 1, an impression 0.1, a cart add 3 and an order 5.
    Output: ``user_id, rank, product_id, score``.
    """
    week = E.user_product_engagement(user_events(spark, tables_dir))
    stored = tables.engagement_totals(spark, tables_dir).select("user_id", "product_id", *schema.COUNTER_COLUMNS)
    counts = E.add_counters(stored, week).where(F.col("product_id") != F.lit(""))
    strength = (
        F.col("impression_count") * 0.1 + F.col("product_view_count") + F.col("added_to_cart_count") * 3 + F.col("product_order_count") * 5
    ).cast("float")
    ratings = materialize(counts.select("user_id", "product_id", strength.alias("strength")).where(F.col("strength") > 0))
    # ALS wants numbers for ids; they are given out in Spark, so users need not fit on one machine.
    users, items = (materialize(global_row_number(ratings.select(key).distinct(), [F.col(key)], ix).withColumn(ix, F.col(ix).cast("int")))
                    for key, ix in (("user_id", "user_ix"), ("product_id", "item_ix")))
    indexed = materialize(ratings.join(users, "user_id").join(items, "product_id"))
    als = ALS(userCol="user_ix", itemCol="item_ix", ratingCol="strength", implicitPrefs=True, rank=16, maxIter=10,
              regParam=0.05, alpha=10.0, coldStartStrategy="drop", seed=7)
    model = als.fit(indexed)
    # Each user needs k plus the number of items it has seen to be sure of k
    # unseen ones.  Users are grouped into tiers by that number rounded up to
    # a power of two, and each tier asks for k + 2^tier candidates, so a user
    # gets at most k + 2 x seen candidates and one heavy user does not
    # inflate the lists of all others.  Tiers number at most log2(items).
    seen = indexed.groupBy("user_ix").agg(F.count(F.lit(1)).alias("seen"))
    tiered = materialize(seen.withColumn("tier", F.ceil(F.log2(F.col("seen") + 1)).cast("int")))
    flat = None
    for row in tiered.select("tier").distinct().orderBy("tier").collect():
        asked = tiered.where(F.col("tier") == row.tier).select("user_ix")
        recs = model.recommendForUserSubset(asked, k + 2 ** row.tier)
        part = recs.select("user_ix", F.posexplode("recommendations").alias("pos", "r")).select(
            "user_ix", "pos", F.col("r.item_ix").alias("item_ix"), F.col("r.rating").alias("score")
        )
        flat = part if flat is None else flat.unionByName(part)
    unseen = flat.join(indexed.select("user_ix", "item_ix"), ["user_ix", "item_ix"], "left_anti")
    ranked = unseen.withColumn("rank", F.row_number().over(Window.partitionBy("user_ix").orderBy("pos")).cast("long")).where(
        F.col("rank") <= k
    )
    return ranked.join(users, "user_ix").join(items, "item_ix").select("user_id", "rank", "product_id", F.col("score").cast("double"))


def propensity_features(counts: DataFrame) -> DataFrame:
    """Model inputs per user and product: log-scaled impressions and views."""
    return counts.select(
        "user_id", "product_id",
        F.log1p("impression_count").alias("log_impressions"),
        F.log1p("product_view_count").alias("log_views"),
        (F.col("product_view_count") > 0).cast("double").alias("viewed"),
        (F.col("added_to_cart_count") > 0).cast("double").alias("label"),
    )


def fit_propensity(train: DataFrame):
    assembler = VectorAssembler(inputCols=["log_impressions", "log_views", "viewed"], outputCol="features")
    model = Pipeline(stages=[assembler, LogisticRegression(maxIter=50, regParam=0.001)]).fit(train)
    return model


def cart_add_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that a user adds a product to the cart, from impressions and views.

    A logistic regression is fitted on every user and product pair of the
    engagement counts (label: at least one cart add) and scores every pair.
    Output: ``user_id, product_id, probability, label``.
    """
    data = materialize(propensity_features(E.user_product_engagement(user_events(spark, tables_dir))))
    model = fit_propensity(data)
    scored = model.transform(data)
    return scored.select("user_id", "product_id", vector_to_array("probability")[1].alias("probability"),
                         F.col("label").cast("boolean").alias("label"))


def product_embeddings_from_paths(spark: SparkSession, tables_dir: str, size: int = 32) -> DataFrame:
    """Product vectors learned by Word2Vec from section paths (products browsed together lie close).

    Output: ``product_id, vector`` (``size`` doubles).
    """
    paths = P.section_paths(section_events(spark, tables_dir))
    sentences = paths.select(
        F.transform(F.filter("steps", lambda s: s["product_id"].isNotNull()), lambda s: s["product_id"]).alias("ids")
    ).where(F.size("ids") > 0)
    sentences = materialize(sentences)
    model = Word2Vec(vectorSize=size, minCount=1, windowSize=5, maxIter=3, seed=11, inputCol="ids", outputCol="v",
                     numPartitions=max(1, spark.sparkContext.defaultParallelism // 2)).fit(sentences)
    return model.getVectors().select(F.col("word").alias("product_id"), vector_to_array("vector").alias("vector"))


def visitor_features(events: DataFrame) -> DataFrame:
    """Per visitor browse and cart behaviour, the inputs of segmentation."""
    keyed = timeline.with_visitor_key(events)
    return keyed.groupBy(*timeline.VISITOR).agg(
        F.first("anonymous_id").alias("anonymous_id"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event") == schema.PRODUCT_VIEWED).alias("views"),
        F.count_if(F.col("event") == schema.PRODUCT_ADDED_TO_CART).alias("cart_adds"),
        F.count_if(F.col("event") == schema.PRODUCT_ORDERED).alias("orders"),
        F.count_if(F.col("event") == schema.PLP_SCROLLED).alias("scrolls"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct(utc_day("received_at")).alias("days"),
    ).drop(*timeline.VISITOR)


def visitor_segments(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Visitors clustered by browse and cart behaviour into ``k`` segments (k-means on log-scaled counts).

    Output: ``anonymous_id, segment`` and the features used.
    """
    feats = visitor_features(track_events(spark, tables_dir))
    cols = ["events", "views", "cart_adds", "orders", "scrolls", "products", "days"]
    logged = materialize(feats.select("anonymous_id", *cols, *[F.log1p(c).alias(f"log_{c}") for c in cols]))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"log_{c}" for c in cols], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=5, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(logged)
    return model.transform(logged).select("anonymous_id", F.col("segment").cast("long"), *cols)

