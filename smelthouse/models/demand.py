"""Forecast daily order lines per product category.

Each category's recent level is multiplied by two factors shared by all categories: day-of-week seasonality, and
the change in demand between the same two periods in previous years. Both are medians of ratios, which makes them
robust to bulk orders and duplicate file loads, and both are shrunk toward 1 when based on few order lines. Only
the first aggregation scans the fact table; everything else uses daily counts.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smelthouse.frames import count_by
from smelthouse.functions.dates import day_literal, within
from smelthouse.functions.money import total
from smelthouse.functions.text import report_label
from smelthouse.plans.layers import Layers
from smelthouse.storage.scratch import pin

HORIZON_DAYS = 28
BASELINE_DAYS = 28
LEVEL_DAYS = 56
# Exactly 52 weeks, so that weekdays align in year-over-year comparisons.
YEAR_DAYS = 364
# Prior strength: a ratio with this many order lines on each side is shrunk halfway toward 1.
PRIOR_LINES = 200


def demand_forecast(layers: Layers, train_start: date, cutoff: date) -> DataFrame:
    """Return ``forecast_lines`` for the four weeks after ``cutoff``, trained on ``train_start`` to ``cutoff``.

    Also returns ``actual_lines`` and ``baseline_lines``, the daily mean over the last four training weeks.
    """
    forecast_start = cutoff + timedelta(days=1)
    forecast_end = cutoff + timedelta(days=HORIZON_DAYS)
    sales = layers.star.sales("order_date", "category").filter(
        within(F.col("order_date"), train_start, forecast_end)
    )
    daily_counts = pin(
        count_by(
            sales,
            report_label("category").alias("category"),
            "order_date",
            name="lines",
        )
    )
    train_df = daily_counts.withColumn(
        "days_ago", F.datediff(day_literal(cutoff), "order_date")
    ).filter("days_ago >= 0")

    levels = train_df.groupBy("category").agg(
        _recent_mean(BASELINE_DAYS).alias("baseline_lines"),
        _recent_mean(LEVEL_DAYS).alias("level"),
    )
    forecast_dates = F.explode(
        F.sequence(day_literal(forecast_start), day_literal(forecast_end))
    )
    actuals = daily_counts.toDF("category", "forecast_date", "actual_lines")
    factor = F.get(
        F.lit(_forecast_factors(train_df)),
        F.pmod(F.datediff(day_literal(cutoff), "forecast_date"), F.lit(7)),
    )
    return (
        levels.withColumn("forecast_date", forecast_dates)
        .join(actuals, ["category", "forecast_date"], "left")
        .fillna(0, ["actual_lines"])
        .select(
            *actuals.columns,
            "baseline_lines",
            (F.col("level") * factor).alias("forecast_lines"),
        )
    )


def _recent_mean(days: int) -> Column:
    return total(F.when(F.col("days_ago") < days, F.col("lines"))) / days


def _forecast_factors(train_df: DataFrame) -> list[float]:
    """Return level multipliers for the cutoff's weekday and the six before it, including yearly seasonality."""
    daily_totals = dict(train_df.groupBy("days_ago").sum("lines").collect())
    n_weeks = (max(daily_totals, default=0) + 1) // 7
    weeks = np.array(
        [daily_totals.get(days_ago, 0) for days_ago in range(7 * n_weeks)]
    ).reshape(n_weeks, 7)
    return (_seasonal_ratio(weeks.sum(axis=1)) * _weekday_pattern(weeks)).tolist()


def _weekday_pattern(weeks: np.ndarray) -> np.ndarray:
    """Estimate each weekday's ratio to the daily mean, using the median across periods of about eight weeks."""
    period_totals = [
        period.sum(axis=0)
        for period in np.array_split(weeks, max(len(weeks) // 8, 1))
        if period.any()
    ]
    ratios = np.median(
        [counts / counts.mean() for counts in period_totals] or [np.ones(7)], axis=0
    )
    factors = _shrink_ratio(ratios, weeks.sum() / 7)
    return factors / factors.mean()


def _seasonal_ratio(weekly_totals: np.ndarray) -> float:
    """Estimate the ratio of median weekly demand in the forecast horizon to that in the level window.

    Uses the median ratio across the previous years that cover both windows.
    """
    year_weeks = YEAR_DAYS // 7
    horizon_weeks = HORIZON_DAYS // 7
    level_weeks = LEVEL_DAYS // 7
    yearly_ratios = [
        (
            np.median(weekly_totals[cutoff - horizon_weeks : cutoff]) / level_median,
            level_median * horizon_weeks,
        )
        for cutoff in range(
            year_weeks, len(weekly_totals) - level_weeks + 1, year_weeks
        )
        if (level_median := np.median(weekly_totals[cutoff : cutoff + level_weeks]))
    ]
    return _shrink_ratio(
        np.median([ratio for ratio, _ in yearly_ratios] or 1),
        sum(n_lines for _, n_lines in yearly_ratios),
    )


def _shrink_ratio(ratio: float | np.ndarray, n_lines: float) -> float | np.ndarray:
    return (ratio * n_lines + PRIOR_LINES) / (n_lines + PRIOR_LINES)
