"""Hourly request forecasting: weekly seasonality scaled to the latest traffic level.

Spark aggregates the log to one row of 168 hourly counts per week with traffic, so the size of the
training data is bounded by the date range. Weeks are weighted by request count, which limits the
influence of spurious weeks caused by bad timestamps.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.functions.clock import HOUR, HOURS_PER_WEEK, period_index

log = logging.getLogger(__name__)

_GROWTH_WEEKS = 4
# Growth tends to level off, so the trend is damped by this factor for each week ahead.
_GROWTH_DAMPING = 0.6
# Candidate weekly decay factors for the seasonal profile, selected by backtesting on recent weeks.
_SEASONAL_DECAY_FACTORS = (1.0, 0.7, 0.3)
_BACKTEST_WEEKS = 3

_CLEANING_PASSES = 3
_OUTLIER_DEVIATIONS = 4
# Converts median absolute deviation (MAD) to standard deviation for normally distributed noise.
_MAD_TO_STDDEV = 1.4826
# The standard deviation of the square root of a Poisson count.
_COUNTING_NOISE = 0.5


@dataclass(frozen=True)
class Forecast:
    """Hourly rows (`hour_start`, `actual`, `forecast`) with model and seasonal naive RMSEs."""

    hours: DataFrame
    rmse: float
    repeated_week_rmse: float


def hourly_traffic_forecast(
    records: DataFrame, cutoff: datetime, weeks: int = 2
) -> Forecast:
    """Forecast `weeks` weeks from `cutoff`, a whole UTC hour, using all earlier hours."""
    if cutoff.tzinfo is None or cutoff.timestamp() % HOUR:
        raise ValueError("cutoff must have a time zone and be a full hour in UTC")
    start = int(cutoff.timestamp()) // HOUR
    end = start + weeks * HOURS_PER_WEEK

    empty_week = np.zeros(HOURS_PER_WEEK, np.int64)
    counts = dict.fromkeys(range(-1, weeks), empty_week) | _weekly_counts(
        records, start, weeks
    )
    history, actual = np.split(
        np.array([counts[week] for week in sorted(counts)]), [-weeks]
    )

    predicted = extrapolate_weeks(history, weeks)
    rmse = _rms(predicted - actual)
    repeated_week_rmse = _rms(history[-1] - actual)
    log.info(
        "root mean squared error: model %.2f, repeated week %.2f",
        rmse,
        repeated_week_rmse,
    )

    table = {
        "hour": np.arange(start, end),
        "actual": actual.ravel(),
        "forecast": predicted.ravel(),
    }
    hourly_forecast = records.sparkSession.createDataFrame(pa.table(table)).select(
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
        "actual",
        "forecast",
    )
    return Forecast(hourly_forecast, rmse, repeated_week_rmse)


def extrapolate_weeks(history: np.ndarray, weeks: int) -> np.ndarray:
    """Forecast the next `weeks` rows of a matrix of hourly counts with one row per week.

    At any volume, the weekly level is far less noisy than an individual hour, so the forecast
    starts from the latest level rather than from a trend line fitted to older weeks.
    """
    active_weeks = history[history.any(axis=1)]
    if not len(active_weeks):
        return np.zeros((weeks, HOURS_PER_WEEK))
    weights = _week_weights(active_weeks.sum(axis=1))
    counts = _replace_outliers(active_weeks, weights)
    levels = np.maximum(counts.mean(axis=1), 1 / HOURS_PER_WEEK)
    return np.outer(
        _forecast_levels(levels, weeks),
        _forecast_seasonality(counts / levels[:, None], weights),
    )


def _weekly_counts(records: DataFrame, start: int, weeks: int) -> dict[int, np.ndarray]:
    """Return hourly counts per non-empty week, keyed by week offset from `start`, up to `weeks`."""
    hour = period_index(F.col("second"), HOUR) - start
    week = period_index(F.col("hour"), HOURS_PER_WEEK).alias("week")
    entry = F.struct(F.pmod("hour", F.lit(HOURS_PER_WEEK)), "count")
    hours = F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))
    table = (
        # Group hours beyond the horizon under null; a filter would parse each timestamp again.
        records.groupBy(F.when(hour < weeks * HOURS_PER_WEEK, hour).alias("hour"))
        .count()
        .groupBy(week)
        .agg(
            F.map_from_entries(
                F.collect_list(F.when(F.isnotnull("hour"), entry))
            ).alias("counts")
        )
        .select(
            "week",
            F.transform(hours, lambda n: F.coalesce(F.col("counts")[n], F.lit(0))),
        )
        .toArrow()
    )
    return {
        n.as_py(): row.values.to_numpy() for n, row in zip(*table.columns) if n.is_valid
    }


def _week_weights(requests: np.ndarray) -> np.ndarray:
    """Return each week's request count divided by the request-weighted median, capped at 1."""
    return np.minimum(
        requests / _weighted_median(np.ma.array(requests[:, None]), requests)[0], 1
    )


def _weighted_median(
    values: np.ma.MaskedArray, weights: np.ndarray
) -> np.ma.MaskedArray:
    """Return the weighted median of each column, given one weight per row."""
    order = values.argsort(axis=0)
    sorted_values = np.take_along_axis(values, order, axis=0)
    cum_weights = np.cumsum(
        np.where(np.ma.getmaskarray(sorted_values), 0, weights[order]), axis=0
    )
    return sorted_values[
        (cum_weights < cum_weights[-1] / 2).sum(axis=0), np.arange(values.shape[1])
    ]


def _replace_outliers(history: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Replace outages and spikes with the expected count for that hour and weekly level.

    Days without traffic are treated as missing: either outages or days before logging began.
    Shorter incidents are detected as hours with large residuals.
    """
    daily = np.ma.masked_equal(history.reshape(-1, 7, 24).sum(axis=2), 0)
    is_observed = np.repeat(~np.ma.getmaskarray(daily), 24, axis=1)
    levels = np.ma.median(daily / _weighted_median(daily, weights), axis=1).filled()[
        :, None
    ]
    normalized = np.ma.array(history / levels, mask=~is_observed)

    medians = _weighted_median(normalized, weights).filled(0)
    expected = levels * medians
    for _ in range(_CLEANING_PASSES):
        residuals = np.abs(np.sqrt(history) - np.sqrt(expected))
        flat_residuals = np.ma.array(residuals, mask=~is_observed).reshape(-1, 1)
        mad = _weighted_median(flat_residuals, weights.repeat(HOURS_PER_WEEK))[0]
        noise_stddev = max(_MAD_TO_STDDEV * mad, _COUNTING_NOISE)
        is_inlier = is_observed & (residuals <= _OUTLIER_DEVIATIONS * noise_stddev)
        means = np.ma.average(
            np.ma.masked_where(~is_inlier, normalized), axis=0, weights=weights
        )
        expected = levels * means.filled(medians)
    return np.where(is_inlier, history, expected)


def _forecast_levels(levels: np.ndarray, weeks: int) -> np.ndarray:
    log_diffs = np.diff(np.log(levels))[-_GROWTH_WEEKS:]
    growth = np.median(log_diffs) if len(log_diffs) == _GROWTH_WEEKS else 0
    return levels[-1] * np.exp(
        growth * np.cumsum(_GROWTH_DAMPING ** np.arange(1, weeks + 1))
    )


def _forecast_seasonality(profiles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    def predict(week: int, decay: float) -> np.ndarray:
        return _estimate_seasonality(
            profiles[:week], weights[:week] * decay ** np.arange(week)[::-1]
        )

    def backtest_error(decay: float) -> float:
        test_weeks = range(1, len(profiles))[-_BACKTEST_WEEKS:]
        return sum(
            weights[week] * _rms(predict(week, decay) - profiles[week])
            for week in test_weeks
        )

    return predict(len(profiles), min(_SEASONAL_DECAY_FACTORS, key=backtest_error))


def _estimate_seasonality(profiles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return hour-of-week means, shrunk towards a multiplicative weekday-hour model when noisy."""
    norm_weights = weights / weights.sum()
    means = (norm_weights @ profiles).reshape(7, 24)
    sum_sq_weights = norm_weights @ norm_weights
    if sum_sq_weights >= 1 or not means.any():
        return means.ravel()
    baseline = np.outer(means.mean(axis=1), means.mean(axis=0)) / means.mean()
    variance = (norm_weights @ (profiles - means.ravel()) ** 2).mean()
    noise_variance = variance * sum_sq_weights / (1 - sum_sq_weights)
    residuals = means - baseline
    return (
        baseline + _signal_share(_rms(residuals) ** 2, noise_variance) * residuals
    ).ravel()


def _signal_share(observed_variance: float, noise_variance: float) -> float:
    return (
        1 - noise_variance / observed_variance
        if observed_variance > noise_variance
        else 0.0
    )


def _rms(values: np.ndarray) -> float:
    return float(np.sqrt(np.mean(np.square(values, dtype=float))))
