"""Segment users by their event type distribution using k-means."""

import logging
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace import schemas
from millrace.functions.events import count_event_type
from millrace.session import run_concurrently
from millrace.sources.scratch import materialize, staged

log = logging.getLogger(__name__)

SHARE_COLUMNS = [f"{event_type}_share" for event_type in schemas.EVENT_TYPES]

# k-means|| usually gives the best fit, but with very few distinct points only random
# initialization guarantees an initial centroid for every segment.
INIT_MODES = ("k-means||", "k-means||", "random")


def type_shares(events: DataFrame) -> DataFrame:
    """Compute each event type's share of a user's events, excluding unknown types."""
    share_exprs = (
        (count_event_type(event_type) / F.count("*")).alias(name)
        for event_type, name in zip(schemas.EVENT_TYPES, SHARE_COLUMNS)
    )
    valid_df = events.filter(
        F.isnotnull("user_id") & F.col("event_type").isin(*schemas.EVENT_TYPES)
    )
    return valid_df.groupBy("user_id").agg(*share_exprs)


def segment_users(events: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each user's event type shares and ``segment`` from the lowest-cost k-means run.

    Many users have identical shares, so the model is fitted on the distinct share vectors, each
    weighted by its user count.
    """
    assembler = VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features")
    shares_df = materialize(type_shares(events), "type-shares")
    kmeans = partial(
        KMeans, k=num_segments, weightCol="count", predictionCol="segment", maxIter=100
    )
    # The default solver fails when there are fewer distinct points than segments.
    estimators = [
        kmeans(initMode=mode, seed=seed, solver="row")
        for seed, mode in enumerate(INIT_MODES)
    ]
    with staged(
        shares_df.groupBy(*SHARE_COLUMNS).count(), "mixes"
    ) as distinct_shares_df:
        if distinct_shares_df.isEmpty():
            return shares_df.withColumn("segment", F.lit(0))
        train_df = assembler.transform(distinct_shares_df)
        models = run_concurrently(
            events.sparkSession, *(partial(est.fit, train_df) for est in estimators)
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    log.info(
        "Segment means by %s: %s",
        SHARE_COLUMNS,
        [center.tolist() for center in best_model.clusterCenters()],
    )
    return best_model.transform(assembler.transform(shares_df)).drop("features")
