"""Hot spot detection using a prospective space-time permutation scan (Kulldorff et al., 2005).

A zone is a rectangle of grid cells. Under the null hypothesis, the fraction of a zone's rows in the
last few days equals the global fraction, which controls for both the zone's baseline and the global
trend. After the initial count per cell and day, the cost depends only on the size of the grid.

Incidents are bursty, so a likelihood ratio that assumes independence would flag every burst. A zone
must instead be significant either as a sustained increase, with the ratio divided by the dispersion
of daily counts, or as a spike that the largest historical burst cannot explain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.times import utc_date
from blotter.storage import materialize

# Dates more than this many days outside the main date range are treated as placeholders or typos.
_OUTLIER_GAP_DAYS = 30

# Minimum period length for a meaningful estimate of the dispersion of daily counts.
_MIN_DISPERSION_DAYS = 7

# Variance-to-mean ratio of a zone's daily counts in the recent period, excluding the peak day.
_SUM_OF_SQUARES_SQL = (
    "aggregate(slice(own.recent, 1, days), 0D, (so_far, day) -> so_far + pow(day, 2))"
)
_NON_PEAK_COUNT_SQL = "(incidents - own.recent[peak])"
_DISPERSION_WITHOUT_PEAK_SQL = f"""try_divide(
    (days - 1) * ({_SUM_OF_SQUARES_SQL} - pow(own.recent[peak], 2)) - pow({_NON_PEAK_COUNT_SQL}, 2), (days - 2) * {_NON_PEAK_COUNT_SQL})"""


@dataclass(frozen=True)
class HotSpotScan:
    """Space-time scan over a configurable set of candidate zones and periods.

    Attributes:
        cells_per_degree: Grid resolution.
        sides: Candidate zone heights and widths in cells, tested at every grid position.
        recent_days: Candidate period lengths. All periods end on the last day of the scan.
        history_days: Lookback length, including the recent days. Defaults to the full history.
        significance: Family-wise error rate, the accepted probability of any false positive.
    """

    cells_per_degree: int = 256
    sides: Sequence[int] = (1, 2, 3, 5)
    recent_days: Sequence[int] = (1, 3, 7, 14)
    history_days: int | None = None
    significance: float = 0.05

    def find(self, df: DataFrame, as_of: date | None = None) -> DataFrame:
        """Return the significant zones that do not overlap a higher-scoring zone.

        ``df`` needs ``event_time`` and ``point``. Each result has a bounding box in degrees, a date
        range, observed ``incidents`` and ``expected`` counts, a ``score``, and a
        Bonferroni-corrected ``p_value``. ``sustained`` is true if the increase is significant even
        without its peak day, and false for a one-off spike.

        All periods end on ``as_of``. By default, the dates are split into ranges at gaps of over
        thirty days, and the last day of the range with the most rows is used.
        """
        cells = self._daily_cells(df)
        last_day = as_of or _find_end_date(cells)
        cells = cells.withColumn("age", F.datediff(F.lit(last_day), "day")).filter(
            "age >= 0"
        )
        if self.history_days is not None:
            cells = cells.filter(F.col("age") < self.history_days)
        zones = self._significant_zones(cells)
        return _suppress_non_maxima(zones).select(
            F.expr(f"cell_row / {self.cells_per_degree} AS south"),
            F.expr(f"(cell_row + height) / {self.cells_per_degree} AS north"),
            F.expr(f"cell_col / {self.cells_per_degree} AS west"),
            F.expr(f"(cell_col + width) / {self.cells_per_degree} AS east"),
            F.date_sub(F.lit(last_day), F.col("days") - 1).alias("first_day"),
            F.lit(last_day).alias("last_day"),
            *("incidents", "expected", "score", "p_value", "sustained"),
        )

    def _daily_cells(self, df: DataFrame) -> DataFrame:
        by_cell_and_day = df.groupBy(
            F.expr(f"floor(point.lat * {self.cells_per_degree}) AS cell_row"),
            F.expr(f"floor(point.lon * {self.cells_per_degree}) AS cell_col"),
            utc_date("event_time").alias("day"),
        )
        return materialize(by_cell_and_day.count())

    def _significant_zones(self, cells: DataFrame) -> DataFrame:
        ages = range(max(self.recent_days))
        recent_counts = F.array(
            *(F.expr(f"sum(if(age = {age}, count, 0))") for age in ages)
        )
        history = F.struct(recent_counts.alias("recent"), F.sum("count").alias("total"))
        zones = self._zones(
            cells.groupBy("cell_row", "cell_col").agg(history.alias("own"))
        )
        num_tests = 2 * zones.count() * len(self.recent_days)

        candidates = (
            zones.withColumn("common", cells.agg(history).scalar())
            .withColumn("days", F.explode(F.lit(list(self.recent_days))))
            .selectExpr(
                "*",
                f"{_period_total_sql('own')} AS incidents",
                f"{_period_total_sql('common')} AS everywhere",
                "array_position(own.recent, array_max(slice(own.recent, 1, days))) - 1 AS peak",
            )
        )
        llr_without_peak = _log_likelihood_ratio(
            "(incidents - own.recent[peak])",
            "(own.total - own.recent[peak])",
            "try_divide(everywhere - common.recent[peak], common.total - common.recent[peak])",
        )
        baseline_dispersion, max_burst = _estimate_overdispersion(
            cells.filter(f"age >= {len(ages)}")
        )
        dispersion = F.greatest(
            F.expr(_DISPERSION_WITHOUT_PEAK_SQL), F.lit(baseline_dispersion)
        )
        spike_score = (
            _log_likelihood_ratio("incidents", "own.total", "share") / max_burst
        )
        return (
            candidates.withColumn("share", F.expr("everywhere / common.total"))
            .withColumn("expected", F.expr("own.total * share"))
            .withColumn(
                "steady",
                F.when(
                    F.col("days") >= _MIN_DISPERSION_DAYS, llr_without_peak / dispersion
                ),
            )
            .withColumn("score", F.greatest("steady", spike_score))
            .withColumn("p_value", F.exp(-F.col("score")) * num_tests)
            .filter(F.col("p_value") <= self.significance)
            .withColumn(
                "sustained", F.exp(-F.col("steady")) * num_tests <= self.significance
            )
            .fillna({"sustained": False})
            .drop("own", "common")
        )

    def _zones(self, cells: DataFrame) -> DataFrame:
        """Sum the per-cell counts in ``own`` by zone, keyed by south-west cell and zone size."""
        recent_counts = F.array(
            *(F.expr(f"sum(own.recent[{n}])") for n in range(max(self.recent_days)))
        )
        corner = F.expr("cell_row - up AS cell_row"), F.expr(
            "cell_col - across AS cell_col"
        )
        sides = F.explode(F.lit(list(self.sides)))
        return materialize(
            _explode_cell_offsets(
                cells.withColumn("height", sides).withColumn("width", sides)
            )
            .groupBy(*corner, "height", "width")
            .agg(
                F.struct(
                    recent_counts.alias("recent"), F.sum("own.total").alias("total")
                ).alias("own")
            )
        )


def _find_end_date(cells: DataFrame) -> date:
    """Return the end of the main date range. The unpartitioned window has only one row per date."""
    date_window = Window.orderBy("day")
    is_after_gap = F.datediff("day", F.lag("day").over(date_window)) > _OUTLIER_GAP_DAYS
    daily_counts = (
        cells.groupBy("day")
        .agg(F.sum("count").alias("count"))
        .withColumn("new", is_after_gap)
    )
    date_ranges = (
        daily_counts.withColumn("stretch", F.count_if("new").over(date_window))
        .groupBy("stretch")
        .agg(F.struct(F.sum("count"), F.max("day").alias("last_day")).alias("each"))
    )
    return date_ranges.agg(F.max("each")["last_day"]).first()[0] or date(1970, 1, 1)


def _estimate_overdispersion(cells: DataFrame) -> tuple[float, float]:
    """Return the weighted median cell dispersion and the largest burst size, both at least 1."""
    daily_totals = cells.groupBy("day").agg(F.sum("count").alias("on_day"))
    total, sum_of_squares = daily_totals.selectExpr(
        "sum(on_day)", "sum(pow(on_day, 2))"
    ).first()
    if not total:
        return 1.0, 1.0
    cell_keys = ["cell_row", "cell_col"]
    expected = F.sum("count").over(Window.partitionBy(cell_keys)) * (
        F.col("on_day") / total
    )
    # The last term adds the squared expected counts of all days, including days with no rows.
    squared_error_sql = f"sum(count * (count - 2 * expected)) + pow(sum(count), 2) * {sum_of_squares / total**2}D"
    stats = (
        cells.join(daily_totals, "day")
        .withColumn("expected", expected)
        .groupBy(cell_keys)
        .agg(
            F.sum("count").alias("rows"),
            F.expr(f"round(({squared_error_sql}) / sum(count), 2) AS dispersion"),
            F.expr("max(count - expected - 5 * sqrt(expected) - 5) AS burst"),
        )
        .selectExpr("percentile(dispersion, 0.5, rows)", "max(burst)")
        .first()
    )
    return max(1.0, stats[0]), max(1.0, stats[1])


def _period_total_sql(history_col: str) -> str:
    return f"aggregate(slice({history_col}.recent, 1, days), 0L, (so_far, day) -> so_far + day)"


def _log_likelihood_ratio(successes: str, trials: str, probability: str) -> Column:
    """Return the binomial log-likelihood ratio, or 0 unless successes exceed the expected count."""
    expected = f"({trials} * ({probability}))"
    failures = f"({trials} - {successes})"
    failure_term = (
        f"if({failures} = 0, 0, {failures} * ln({failures} / ({trials} - {expected})))"
    )
    return F.expr(
        f"if({successes} > {expected}, {successes} * ln({successes} / {expected}) + {failure_term}, 0)"
    )


def _explode_cell_offsets(zones: DataFrame) -> DataFrame:
    """Explode zones into cells, with ``up`` and ``across`` offsets from the south-west corner."""
    exploded = zones.withColumn("up", F.expr("explode(sequence(0, height - 1))"))
    return exploded.withColumn("across", F.expr("explode(sequence(0, width - 1))"))


def _suppress_non_maxima(zones: DataFrame) -> DataFrame:
    """Keep only the zones that have the highest score in every cell they cover."""
    order_cols = [F.desc("score"), "height", "width", "days", "cell_row", "cell_col"]
    cell_window = Window.partitionBy(
        F.expr("cell_row + up"), F.expr("cell_col + across")
    )
    ranked = _explode_cell_offsets(zones).withColumn(
        "place", F.row_number().over(cell_window.orderBy(*order_cols))
    )
    return (
        ranked.groupBy(zones.columns)
        .agg(F.max("place").alias("worst"))
        .filter("worst = 1")
    )
