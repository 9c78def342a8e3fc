"""Forecast orders and calls as the product of a recent level, weekly seasonality and a linear trend.

Seasonality and trend are fitted across the whole business, because a small shop has too few
orders to estimate its own. Only the level is estimated per shop.

Every day since the first event is included, with zero for days without events. Because a load can
miss data, a day far below the rolling median for its weekday is treated as partially recorded.
A weekday on which the business is always closed has a median of zero and is treated as complete.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.times import midnight_lit, utc_timestamp
from shopledger.operators.call_feed import deduplicate_calls
from shopledger.session import checkpointed

HALF_LIFE_DAYS = 21
_DAILY_DECAY = 0.5 ** (1 / HALF_LIFE_DAYS)
_WEEKS_IN_YEAR = 52
# Half-life for weighting the weekly year-over-year comparisons in the growth estimate.
_GROWTH_HALF_LIFE_WEEKS = 13
# Strength of the zero-growth prior, as a pseudo-count of events.
_GROWTH_PRIOR = 25
# Missing-data detection: the rolling median window in weeks, and how many Poisson standard
# deviations a day may fall below that median before it is treated as incomplete.
_MEDIAN_WEEKS, _DEVIATIONS = 9, 2


@dataclass(frozen=True)
class Pattern:
    """Seasonality and trend of daily counts. ``age`` is 1 the day before the forecast, then 0, -1..."""

    # Both arrays are indexed by age: weekday_factors by age % 7, recorded by age - 1.
    weekday_factors: np.ndarray
    recorded: np.ndarray
    daily_growth: float

    @classmethod
    def fit(cls, counts: DataFrame) -> "Pattern":
        """Fit on the ``age`` and ``events`` of all rows. Collects one total per day to the driver."""
        events_by_age = dict(counts.groupBy("age").sum("events").collect())
        ages = np.arange(1, max(events_by_age, default=1) + 1)
        totals = np.array([events_by_age.get(age, 0) for age in ages.tolist()], float)

        medians = np.empty(len(ages))
        for weekday in range(7):
            window = pd.Series(totals[weekday::7]).rolling(
                _MEDIAN_WEEKS, min_periods=1, center=True
            )
            medians[weekday::7] = window.median()
        missing_events = np.maximum(
            medians - _DEVIATIONS * np.sqrt(medians) - totals, 0
        )
        recorded = 1 - missing_events / np.maximum(medians, 1)

        # Add-one smoothing keeps the weekday factors close to 1 when data is sparse.
        expected = np.bincount(ages % 7, recorded, 7) * totals.sum() / recorded.sum()
        factors = (np.bincount(ages % 7, totals, 7) + 1) / (expected + 1)
        return cls(factors, recorded, _estimate_daily_growth(totals + missing_events))

    def weights(self, ages: np.ndarray) -> np.ndarray:
        """Return the expected volume at each age as a multiple of the level."""
        return self.weekday_factors[ages % 7] * np.maximum(
            1 - self.daily_growth * ages, 0.05
        )

    def level(self) -> Column:
        """Return an aggregate expression for a group's level, exponentially weighted by recency.

        Days without events have no rows, so the divisor is based on the group's age, not its rows.
        """
        ages = np.arange(1, len(self.recorded) + 1)
        exposure = np.cumsum(self.recorded * self.weights(ages) * _DAILY_DECAY**ages)
        # Truncate at the age where the cumulative sum stops changing in double precision.
        age_cap = np.argmax(exposure) + 1
        divisor = f"element_at({_double_array_sql(exposure[:age_cap])}, least(max(age), {age_cap}))"
        return F.expr(f"sum(events * pow({_DAILY_DECAY}, age)) / {divisor}")


def forecast_orders(facts: DataFrame, first_day: date, days: int) -> DataFrame:
    """Forecast each shop's daily orders for ``days`` days from ``first_day``, using earlier orders."""
    counts = checkpointed(
        facts.where(
            F.isnotnull("project_name")
            & (F.col("created_at") < midnight_lit(first_day))
        )
        .distinct()
        .groupBy(
            "project_name", F.datediff(F.lit(first_day), "created_at").alias("age")
        )
        .agg(F.count("*").alias("events"))
    )
    pattern = Pattern.fit(counts)
    weights = _double_array_sql(pattern.weights(-np.arange(days)))
    return (
        counts.groupBy("project_name")
        .agg(pattern.level().alias("level"))
        .selectExpr("*", f"posexplode({weights}) AS (days_ahead, weight)")
        .selectExpr(
            "project_name",
            f"DATE '{first_day}' + days_ahead AS day",
            "level * weight AS expected_orders",
        )
    )


def forecast_calls(stored_calls: DataFrame, first_day: date, days: int) -> DataFrame:
    """Forecast hourly incoming calls for ``days`` days from ``first_day``."""
    counts = checkpointed(
        deduplicate_calls(stored_calls, "call_type")
        .where("call_type = 'in'")
        .select(utc_timestamp("start").alias("started"))
        .where(F.col("started") < midnight_lit(first_day))
        .groupBy(
            F.datediff(F.lit(first_day), "started").alias("age"),
            F.expr("hour(started) hour"),
        )
        .agg(F.count("*").alias("events"))
    )
    pattern = Pattern.fit(counts)
    by_hour = np.full(24, 1 / 24)
    for hour, events in counts.groupBy("hour").sum("events").collect():
        by_hour[hour] += events
    weights = _double_array_sql(
        np.outer(pattern.weights(-np.arange(days)), by_hour / by_hour.sum()).ravel()
    )
    return (
        counts.agg(F.zeroifnull(pattern.level()).alias("level"))
        .selectExpr("level", f"posexplode({weights}) AS (hours_ahead, weight)")
        .select(
            (midnight_lit(first_day) + F.expr("hours_ahead * INTERVAL 1 HOUR")).alias(
                "hour_start"
            ),
            F.expr("level * weight AS expected_calls"),
        )
    )


def _estimate_daily_growth(daily_totals: np.ndarray) -> float:
    """Estimate daily growth as a fraction of the current level, from totals ordered newest first.

    Comparing weeks year over year removes annual seasonality. Each pair is weighted by the
    precision of its ratio, so weeks before the business opened get zero weight.
    """
    weekly_totals = (
        daily_totals[: len(daily_totals) // 7 * 7].reshape(-1, 7).sum(axis=1)
    )
    current = weekly_totals[:-_WEEKS_IN_YEAR]
    year_ago = weekly_totals[_WEEKS_IN_YEAR:]
    recency = 0.5 ** (np.arange(len(current)) / _GROWTH_HALF_LIFE_WEEKS)
    weights = recency * current * year_ago / np.maximum(current + year_ago, 1)
    log_ratio = (
        weights
        @ np.log((year_ago + 0.5) / (current + 0.5))
        / (weights.sum() + _GROWTH_PRIOR)
    )
    return float(-np.expm1(log_ratio) / (7 * _WEEKS_IN_YEAR))


def _double_array_sql(values: np.ndarray) -> str:
    return f"array({', '.join(f'{value:.12e}' for value in values)})"
