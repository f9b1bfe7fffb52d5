"""Decision list classifiers that label an item by its single strongest feature.

A decision list (Yarowsky, Decision Lists for Lexical Ambiguity Resolution, 1994) is trained with
aggregations and applied with a join, so the model scales with the data and is deterministic.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import evaluate_once
from blotter.functions.text import unigrams_and_bigrams, words
from blotter.operators.skew import join_summary
from blotter.storage import materialize

# Grid resolutions, with cell sizes from about 7 m to about 110 km.
CELLS_PER_DEGREE = (16384, 1024, 512, 256, 128, 32, 1)


@dataclass(frozen=True)
class DecisionList:
    """Classifier that predicts a string label from a single column.

    Attributes:
        item: Name of the only input column. Each distinct value is processed once.
        with_clues: Function that explodes each row into one row per feature, in column ``clue``.
        strength: SQL expression that ranks features. It can reference ``clue``, ``support`` (the
            feature's training row count) and ``votes`` (the count of its most frequent label).
    """

    item: str
    with_clues: Callable[[DataFrame], DataFrame]
    strength: str

    def learn(self, train_df: DataFrame, label_col: str) -> DataFrame:
        """Learn a ``prediction`` per ``clue``. The null clue holds the overall majority label."""
        counts = materialize(
            train_df.groupBy(self.item, F.col(label_col).alias("label")).count()
        )
        feature_counts = self.with_clues(counts).unionByName(
            counts, allowMissingColumns=True
        )
        return materialize(
            feature_counts.groupBy("clue", "label")
            .agg(F.sum("count").alias("count"))
            .groupBy("clue")
            .agg(
                F.expr("min_by(label, (-count, label)) AS prediction"),
                F.max("count").alias("votes"),
                F.sum("count").alias("support"),
            )
        )

    def predict(self, rules: DataFrame, rows: DataFrame) -> DataFrame:
        """Add ``prediction``, null only if the training set was empty. Scans ``rows`` twice."""
        item_predictions = (
            self.with_clues(rows.select(self.item).distinct())
            .join(rules, "clue")
            .groupBy(self.item)
            .agg(F.expr(f"max_by(prediction, ({self.strength}, clue)) AS prediction"))
        )
        default_label = rules.filter("clue IS NULL").select("prediction").scalar()
        predictions = join_summary(rows, item_predictions, self.item, "left")
        return predictions.withColumn(
            "prediction", F.coalesce("prediction", default_label)
        )


def _explode_terms(rows: DataFrame) -> DataFrame:
    tokenized = rows.withColumn("_words", evaluate_once(words("descript")))
    return tokenized.withColumn("clue", F.explode(unigrams_and_bigrams("_words"))).drop(
        "_words"
    )


def _explode_grid_cells(rows: DataFrame) -> DataFrame:
    cell_exprs = (
        f"struct({n} AS fineness, floor(point.lat * {n}) AS row, floor(point.lon * {n}) AS col)"
        for n in CELLS_PER_DEGREE
    )
    return rows.withColumn("clue", F.expr(f"explode(array({', '.join(cell_exprs)}))"))


# Use the unigram or bigram with the highest precision, smoothed to penalise rare terms.
DESCRIPTION_MODEL = DecisionList("descript", _explode_terms, "votes / (support + 2)")

# Prefer the finest grid cell where two examples agree, to tolerate a single mislabelled record.
LOCATION_MODEL = DecisionList(
    "point", _explode_grid_cells, "least(votes, 2), clue.fineness"
)
