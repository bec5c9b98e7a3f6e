"""Forecast each country's daily event volume for the week after a cutoff date.

The forecast blends three predictors, each suited to a different country size:

* ``week_before``: the same weekday a week ago (seasonal naive), which reacts quickly to trends;
* ``usual``: the four-week median for that weekday, which is robust to one-day spikes;
* ``pooled``: the country's level times the global weekly seasonality, for sparse countries.

The blend weights are chosen to minimize backtest error over the last weeks of history.
"""

import itertools
import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.sources.scratch import materialize

log = logging.getLogger(__name__)

WEEK = 7
LOOKBACK_WEEKS = 4
BACKTEST_WEEKS = 2
PREDICTORS = ("week_before", "usual", "pooled")

# All weight combinations that sum to 1 in steps of 0.25. The seasonal naive baseline comes first.
BLEND_WEIGHT_GRID = [
    [quarters / 4 for quarters in split]
    for split in itertools.product(range(4, -1, -1), repeat=len(PREDICTORS))
    if sum(split) == 4
]


@dataclass(frozen=True)
class Forecast:
    """Forecast rows, weights, and absolute holdout errors of the blend and the naive baseline."""

    rows: DataFrame
    weights: dict[str, float]
    error: float
    week_before_error: float


def forecast_volumes(volumes: DataFrame, cutoff: date) -> Forecast:
    """Forecast a week from ``event_rows`` per ``country_name`` and ``date`` up to ``cutoff``."""
    samples = materialize(_build_forecast_samples(volumes, cutoff), "forecast-cases")
    is_holdout = F.col("weeks_back") == 0
    backtest, holdout = _compute_blend_errors(samples, is_holdout)

    best = backtest.index(min(backtest))
    rows = samples.filter(is_holdout).select(
        "country_name",
        F.date_add(F.lit(cutoff), F.col("ahead")).alias("date"),
        F.col("actual").alias("actual_rows"),
        F.col("week_before").alias("week_before_rows"),
        _blend(F.lit(BLEND_WEIGHT_GRID[best])).alias("forecast_rows"),
    )
    forecast = Forecast(
        rows, dict(zip(PREDICTORS, BLEND_WEIGHT_GRID[best])), holdout[best], holdout[0]
    )
    log.info(
        "Blend %s errs by %.0f events in the held-out week, repeating the week before by %.0f",
        forecast.weights,
        forecast.error,
        forecast.week_before_error,
    )
    return forecast


def _build_forecast_samples(volumes: DataFrame, cutoff: date) -> DataFrame:
    """Build predictors and actuals per country, origin (``weeks_back``) and horizon (``ahead``)."""
    lookback_days = WEEK * LOOKBACK_WEEKS
    day = F.datediff("date", F.lit(cutoff)) + WEEK * F.col("weeks_back")
    window_entry = F.when(
        day.between(1 - lookback_days, WEEK), F.struct(day, "event_rows")
    )
    past_volume = F.when(
        day.between(1 - lookback_days, 0), F.col("event_rows")
    ).otherwise(0)
    series = (
        volumes.withColumn(
            "weeks_back", F.explode(F.lit(list(range(BACKTEST_WEEKS + 1))))
        )
        .groupBy("country_name", "weeks_back")
        .agg(
            F.min(day).alias("first_day"),
            F.map_from_entries(F.collect_list(window_entry)).alias("five_weeks"),
            ((F.sum(past_volume) - F.max(past_volume)) / (lookback_days - 1)).alias(
                "level"
            ),
        )
        .filter(F.col("first_day") <= 0)
        .withColumn("ahead", F.explode(F.lit(list(range(1, WEEK + 1)))))
    )

    def lag_volume(weeks: int) -> Column:
        return F.zeroifnull(
            F.try_element_at("five_weeks", F.col("ahead") - WEEK * weeks)
        )

    sorted_lags = F.sort_array(F.array(*map(lag_volume, range(1, LOOKBACK_WEEKS + 1))))
    median = (
        sorted_lags[(LOOKBACK_WEEKS - 1) // 2] + sorted_lags[LOOKBACK_WEEKS // 2]
    ) / 2
    seasonal_index = F.try_divide(
        F.avg("usual").over(Window.partitionBy("weeks_back", "ahead")),
        F.avg("usual").over(Window.partitionBy("weeks_back")),
    )
    return (
        series.withColumns(
            {"actual": lag_volume(0), "week_before": lag_volume(1), "usual": median}
        )
        .withColumn("pooled", F.col("level") * F.coalesce(seasonal_index, F.lit(1.0)))
        .select("country_name", "weeks_back", "ahead", "actual", *PREDICTORS)
    )


def _compute_blend_errors(
    samples: DataFrame, is_holdout: Column
) -> tuple[list[float], list[float]]:
    """Return each blend's total absolute error for the backtest weeks and for the holdout week."""
    candidates = samples.select(
        "*", F.posexplode(F.lit(BLEND_WEIGHT_GRID)).alias("blend", "weights")
    )
    error = F.sum(F.abs(_blend(F.col("weights")) - F.col("actual")))
    errors = {split: [0.0] * len(BLEND_WEIGHT_GRID) for split in (False, True)}
    for split, blend_index, total in (
        candidates.groupBy(is_holdout, "blend").agg(error).collect()
    ):
        errors[split][blend_index] = total
    return errors[False], errors[True]


def _blend(weights: Column) -> Column:
    return sum(
        weights[index] * F.col(predictor) for index, predictor in enumerate(PREDICTORS)
    )
