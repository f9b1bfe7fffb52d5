"""Logistic regression model for the probability that an incident is resolved."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import settings
from blotter.functions.text import words
from blotter.schemas import UNRESOLVED
from blotter.storage import materialize, scratch_path

# Number of hash buckets. Every feature is hashed, with no minimum frequency.
NUM_HASHED_FEATURES = 2**16


def traits() -> Column:
    """Return the features known at report time: category, district, hour and description tokens."""
    categorical_features = F.expr("""array(
            concat_ws('=', 'category', category),
            concat_ws('=', 'district', pddistrict),
            concat_ws('=', 'hour', hour(event_time))
        )""")
    return F.array_union(categorical_features, words("descript")).alias("traits")


def score_resolutions(history: DataFrame, incidents: DataFrame) -> DataFrame:
    """Train on ``history`` rows with a known ``resolution`` and add ``probability`` to incidents.

    Both inputs need the :func:`traits` column. Duplicate examples are merged into one weighted row.
    """
    train_df = materialize(
        history.filter("resolution IS NOT NULL")
        .groupBy("traits", F.expr(f"double(resolution <> '{UNRESOLVED}') AS label"))
        .count()
    )
    num_examples, base_rate = train_df.agg(
        F.sum("count"), F.expr("sum(label * count) / sum(count)")
    ).first()
    if not num_examples or base_rate in (0, 1):
        return incidents.withColumn(
            "probability", F.lit(base_rate if num_examples else 0.5)
        )

    encoder = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    # L2 regularisation (a Gaussian prior on each weight) that weakens as the training set grows.
    regression = LogisticRegression(
        weightCol="count", regParam=1 / num_examples, standardization=False, tol=1e-7
    )
    # Fix the row order so that floating-point sums, and therefore the model, are reproducible.
    num_partitions = math.ceil(
        train_df.count() / settings.get_rows_per_task(train_df.sparkSession)
    )
    sorted_df = train_df.repartition(num_partitions, "traits").sortWithinPartitions(
        "traits", "label"
    )
    # Save and reload the model to drop its training summary. The summary references the session,
    # which cannot be serialised for tasks once it has observed any metrics.
    model_path = scratch_path(train_df.sparkSession, "model")
    regression.fit(encoder.transform(sorted_df)).write().session(
        train_df.sparkSession
    ).save(model_path)
    model = (
        LogisticRegressionModel.read().session(train_df.sparkSession).load(model_path)
    )
    scored = model.transform(encoder.transform(incidents))
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return scored.select(*incidents.columns, probability.alias("probability"))
