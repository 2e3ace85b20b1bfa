"""Forecast daily counts with a piecewise linear trend and yearly seasonality.

The model follows Taylor and Letham (2018) and is fitted by penalised least squares.
Spark aggregates the readings to one row per series and day, so the date range bounds the size of
each series, and fits any number of series in parallel.
"""

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from apronworks.sources.scratch import materialize

HORIZON = 90
COVERAGE = 0.8

# Number of candidate trend changepoints, and the fraction of the history they are spread over.
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
FOURIER_ORDER = 10
YEAR_DAYS = 365.25

# Prior scales for annual growth, a changepoint and the first harmonic, relative to the series maximum.
# They apply to series of any length and keep short series from overfitting.
_GROWTH_PRIOR_SCALE = 2.0
_CHANGEPOINT_PRIOR_SCALE = 0.05
_SEASONALITY_PRIOR_SCALE = 0.1
_IRLS_ITERATIONS = 8
_NOISE_PRIOR_DAYS = 4
_BACKTEST_FOLDS = 4

# Maximum in-sample error, relative to a least-squares baseline of a linear trend plus one yearly harmonic.
_ERROR_TOLERANCE_FACTOR = 1.04

# Harmonic order of each Fourier term. Each order has a sine and a cosine term.
_HARMONIC_ORDERS = np.repeat(np.arange(1, FOURIER_ORDER + 1), 2)

_FORECAST_SCHEMA = (
    "is_future boolean, trend double, yearly double, yhat double, yhat_lower double, "
    "yhat_upper double"
)


def forecast(
    daily_df: DataFrame,
    horizon: int = HORIZON,
    by: Sequence[str] = (),
    coverage: float = COVERAGE,
) -> DataFrame:
    """Fit each time series of ``y`` by date ``ds`` and forecast ``horizon`` days past its last date.

    ``yhat`` is ``trend`` plus ``yearly``. The prediction interval covers a ``coverage`` fraction of the
    history. For future dates it widens with parameter uncertainty and the size of past trend changes,
    and is wide enough to cover the same fraction of the last year's backtest errors. Series with only
    one date are dropped.
    """
    if horizon < 0:
        raise ValueError(f"horizon must not be negative, but is {horizon}")
    input_fields = [
        f"`{name}` {dtype}" for name, dtype in daily_df.select(*by, "ds", "y").dtypes
    ]
    schema = StructType.fromDDL(", ".join([*input_fields, _FORECAST_SCHEMA]))
    empty_result = to_arrow_schema(schema).empty_table()

    def forecast_group(keys, series):
        if len(series) < 2:
            return empty_result
        forecast_cols = _forecast_series(series.sort_by("ds"), horizon, coverage)
        key_cols = {
            name: pa.repeat(key, len(series) + horizon) for name, key in zip(by, keys)
        }
        return pa.table(key_cols | forecast_cols)

    # Series are small but expensive to fit, so prevent AQE from coalescing them into one partition.
    num_partitions = daily_df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = daily_df.repartition(num_partitions, *by) if by else daily_df
    return partitioned_df.groupBy(*by).applyInArrow(forecast_group, schema)


def _fit_weights(
    trend_terms: np.ndarray,
    seasonal_terms: np.ndarray,
    y: np.ndarray,
    years: float,
    noise_std: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the MAP weights and a square root of their covariance at unit noise.

    Only the intercept is unpenalised.
    """
    design = np.hstack([trend_terms, seasonal_terms])
    changepoints = slice(2, trend_terms.shape[1])
    q, r = np.linalg.qr(design)
    target = np.pad(q.T @ y, (0, design.shape[1]))
    y_scale = max(np.abs(y).max(), 1)
    reg_strength = max(noise_std / y_scale, 1e-3)

    penalties = np.zeros(design.shape[1])
    penalties[1], penalties[changepoints] = (
        1 / (_GROWTH_PRIOR_SCALE * years),
        1 / _CHANGEPOINT_PRIOR_SCALE,
    )
    penalties[changepoints.stop :] = _HARMONIC_ORDERS / _SEASONALITY_PRIOR_SCALE
    # IRLS turns the L2 penalty on changepoints into an L1 penalty, which favours a few sharp changes.
    for _ in range(_IRLS_ITERATIONS):
        system = np.vstack([r, np.diag(reg_strength * penalties)])
        weights = np.linalg.lstsq(system, target)[0]
        penalties[changepoints] = (
            _CHANGEPOINT_PRIOR_SCALE * np.abs(weights[changepoints]) / y_scale + 1e-8
        ) ** -0.5
    return weights, np.linalg.pinv(system)


def _fit_extra_changepoints(
    time: np.ndarray, residuals: np.ndarray, max_error: float
) -> np.ndarray:
    """Fit a piecewise linear trend correction, adding knots until the residual norm is within ``max_error``.

    A regularised model can fit a short series worse than an unpenalised line plus one harmonic. The
    correction closes that gap without changing the final slope, so unlike unpenalised seasonality it
    cannot diverge when extrapolated.
    """
    num_obs, num_segments = len(residuals), 2
    correction = np.zeros_like(time)
    while (
        np.linalg.norm(residuals - correction[:num_obs]) > max_error
        and num_segments < 2 * num_obs
    ):
        knots = time[
            np.unique(np.linspace(0, num_obs - 1, num_segments + 1).astype(int))
        ]
        hat_basis = np.column_stack(
            [np.interp(time, knots, unit_vector) for unit_vector in np.eye(len(knots))]
        )
        correction = hat_basis @ np.linalg.lstsq(hat_basis[:num_obs], residuals)[0]
        num_segments = 2 * num_segments
    if not correction.any():
        return correction
    # Shrink the correction to the minimum needed to meet the error tolerance.
    slack = max(max_error**2 - np.sum((residuals - correction[:num_obs]) ** 2), 0)
    return correction * (1 - np.sqrt(slack / np.sum(correction[:num_obs] ** 2)))


def _estimate_noise(y: np.ndarray) -> float:
    """Estimate the noise standard deviation from first differences, which largely cancel trend and seasonality.

    A few pseudo-observations with Poisson variance prevent an underestimate on short, stable series.
    """
    return np.sqrt(
        np.mean([*np.diff(y) ** 2 / 2, *[np.abs(y).mean()] * _NOISE_PRIOR_DAYS])
    )


def _fourier_terms(days: np.ndarray) -> np.ndarray:
    return np.sin(
        2 * np.pi * days[:, None] * _HARMONIC_ORDERS / YEAR_DAYS
        + np.tile([0, np.pi / 2], FOURIER_ORDER)
    )


def _fit(days: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the first ``len(y)`` days. Return the trend, seasonality and variance of their sum for all days."""
    num_obs, noise_std = len(y), _estimate_noise(y)
    span = days[num_obs - 1] - days[0]
    time = (days - days[0]) / span
    changepoint_indices = np.linspace(
        0, CHANGEPOINT_RANGE * (num_obs - 1), N_CHANGEPOINTS + 1
    ).astype(int)
    hinges = np.maximum(time[:, None] - time[np.unique(changepoint_indices)[1:]], 0)
    trend_terms = np.column_stack([np.ones_like(time), time, hinges])
    seasonal_terms = _fourier_terms(days)
    weights, cov_sqrt = _fit_weights(
        trend_terms[:num_obs], seasonal_terms[:num_obs], y, span / YEAR_DAYS, noise_std
    )
    trend_weights, seasonal_weights = np.split(weights, [trend_terms.shape[1]])

    param_variance = noise_std**2 * np.sum(
        (np.hstack([trend_terms, seasonal_terms]) @ cov_sqrt) ** 2, axis=1
    )
    drift_variance = np.sum(trend_weights[2:] ** 2) * np.maximum(time - 1, 0) ** 3 / 3
    return (
        trend_terms @ trend_weights,
        seasonal_terms @ seasonal_weights,
        param_variance + drift_variance,
    )


def _backtest_errors(days: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the forecast errors of an expanding-window backtest over the last few quarters."""
    errors, stop = [np.zeros(1)], len(y)
    for _ in range(_BACKTEST_FOLDS):
        start = np.searchsorted(days, days[stop - 1] - HORIZON, side="right")
        if start < max(2, len(y) / 2):
            break
        trend, yearly, _ = _fit(days[:stop], y[:start])
        errors.append((y[:stop] - trend - yearly)[start:])
        stop = start
    return np.concatenate(errors)


def _forecast_series(series: pa.Table, horizon: int, coverage: float) -> dict:
    y = series["y"].to_numpy().astype(float)
    num_obs = len(series)
    history_dates = series["ds"].to_numpy()
    dates = np.concatenate(
        [history_dates, history_dates[-1] + np.arange(1, horizon + 1)]
    )
    days = dates.astype(float)
    trend, yearly, variance = _fit(days, y)

    baseline = np.column_stack(
        [
            np.ones(num_obs),
            days[:num_obs] - days[0],
            _fourier_terms(days[:num_obs])[:, :2],
        ]
    )
    max_error = _ERROR_TOLERANCE_FACTOR * np.linalg.norm(
        y - baseline @ np.linalg.lstsq(baseline, y)[0]
    )
    correction = _fit_extra_changepoints(
        days, y - (trend + yearly)[:num_obs], max_error
    )
    trend = trend + correction
    yhat = trend + yearly

    quantile_levels = [(1 - coverage) / 2, (1 + coverage) / 2]
    z = NormalDist().inv_cdf(quantile_levels[1])
    history_margins = np.maximum(
        [-1, 1] * np.quantile(y - yhat[:num_obs], quantile_levels), 0
    )
    model_margin = z * np.sqrt(variance + correction**2)[num_obs:, None]
    backtest_margin = np.quantile(np.abs(_backtest_errors(days, y)), coverage)
    future_margins = np.maximum(
        np.hypot(np.maximum(history_margins, z * _estimate_noise(y)), model_margin),
        backtest_margin,
    )
    lower_margin, upper_margin = np.vstack(
        [np.tile(history_margins, (num_obs, 1)), future_margins]
    ).T
    return {
        "ds": dates,
        "y": pa.chunked_array(
            [*series["y"].chunks, pa.nulls(horizon, series["y"].type)]
        ),
        "is_future": dates > history_dates[-1],
        "trend": trend,
        "yearly": yearly,
        "yhat": yhat,
        "yhat_lower": yhat - lower_margin,
        "yhat_upper": yhat + upper_margin,
    }


def backtest(
    daily_df: DataFrame, horizon: int = HORIZON, by: Sequence[str] = ()
) -> DataFrame:
    """Hold out the last ``horizon`` days of each series, forecast them and compute accuracy metrics.

    ``mae`` is the mean absolute error, and ``coverage`` the fraction of days within the prediction interval.
    ``flat_mae`` is the error of a naive baseline that predicts the mean of the preceding ``horizon`` days.
    """
    series_window = Window.partitionBy(*by)
    age_days = datediff(F.max("ds").over(series_window), "ds")
    baseline = avg(when(col("_age").between(horizon, 2 * horizon - 1), col("y"))).over(
        series_window
    )
    history_df = materialize(
        daily_df.withColumn("_age", age_days).withColumn("_flat", baseline)
    )
    forecast_df = forecast(history_df.where(col("_age") >= horizon), horizon, by).where(
        "is_future"
    )
    actual = col("y")
    return (
        forecast_df.drop("y")
        .join(history_df, [*by, "ds"])
        .groupBy(*by)
        .agg(
            count("*").alias("days"),
            avg(F.abs(actual - col("yhat"))).alias("mae"),
            avg(F.abs(actual - col("_flat"))).alias("flat_mae"),
            avg(actual.between(col("yhat_lower"), col("yhat_upper")).cast("int")).alias(
                "coverage"
            ),
        )
    )
