"""Estimate the probability that a published point is misplaced, without labelled data.

The score uses three signals: the distance to the trial's closest other coordinate level, the
distance to the other trials in its sub-region, and the deviation from the expected sowing day for
that location. Trials are modelled as a mixture of a well-placed and a misplaced class, which differ
in the mean logarithm of each signal. Fitting the mixture learns the weight of each signal.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from fieldfix.functions.coordinates import is_in_range
from fieldfix.functions.sphere import great_circle_km
from fieldfix.operators.joins import join_group_columns
from fieldfix.operators.levels import compute_level_offsets
from fieldfix.operators.sowing import predict_sowing_days, sowing_day
from fieldfix.workspace import checkpoint

# Typical (well-placed, misplaced) values of each signal. They initialise the fit and act as a
# prior of a few pseudo-observations, which keeps it stable on data without any errors.
SIGNALS = {"level_km": (2, 500), "neighbour_km": (20, 1000), "sowing_gap_days": (5, 10)}
_PRIOR_TRIALS = 5
_PRIOR_SHARES = (0.95, 0.05)
_BINS_PER_LOG_UNIT = 2
_EM_ITERATIONS = 50

_SUB_REGION_KEY = ["pais", "macro_region", "micro_region"]
_MIN_NEIGHBOURS = 3


@dataclass(frozen=True)
class _GaussianMixture:
    """A Gaussian mixture over the log signals: component 0 is well-placed and 1 is misplaced.

    The components share their variances, so the log odds are linear and non-decreasing in each
    log signal.
    """

    shares: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def coefficients(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds, and each signal's slope and midpoint (where its term is 0)."""
        slopes = np.maximum(self.means[1] - self.means[0], 0) / self.variances
        return np.log(self.shares[1] / self.shares[0]), slopes, self.means.mean(axis=0)

    def log_odds(self) -> Column:
        prior_log_odds, slopes, midpoints = self.coefficients()
        terms = (
            f"coalesce({slope}D * (log1p({signal}) - {midpoint}D), 0)"
            for signal, slope, midpoint in zip(SIGNALS, slopes, midpoints, strict=True)
        )
        return expr(" + ".join([f"{prior_log_odds}D", *terms]))


def score_misplacement(history: DataFrame) -> DataFrame:
    """Return each trial's :data:`SIGNALS` and its misplacement ``log_odds`` and ``probability``.

    A signal that can't be computed is null and doesn't affect the score. Points with out-of-range
    coordinates are always scored as misplaced.
    """
    in_range = is_in_range("longitud", "latitud")
    signals = checkpoint(_compute_signals(history.filter(in_range)))
    out_of_range_scores = history.filter(~in_range).selectExpr(
        "id_ensayo", "double('Infinity') AS log_odds"
    )
    return (
        signals.withColumn(
            "log_odds", _fit_mixture(*_build_histogram(signals)).log_odds()
        )
        .unionByName(out_of_range_scores, allowMissingColumns=True)
        .selectExpr("*", "1 / (1 + exp(-log_odds)) AS probability")
    )


def _compute_signals(history: DataFrame) -> DataFrame:
    trials = history.withColumn("sowing_day", sowing_day()).select(
        "id_ensayo",
        *_SUB_REGION_KEY,
        "tipo_semilla",
        "longitud",
        "latitud",
        "sowing_day",
    )
    centres = trials.groupBy(*_SUB_REGION_KEY).agg(
        expr("count(*) AS neighbours"),
        expr("percentile_approx(longitud, 0.5, 1000) AS centre_lon"),
        expr("percentile_approx(latitud, 0.5, 1000) AS centre_lat"),
    )
    distance_to_centre = great_circle_km(
        "longitud", "latitud", "centre_lon", "centre_lat"
    )
    min_level_offsets = (
        compute_level_offsets(history)
        .groupBy("id_ensayo")
        .agg(expr("min(distance_km) AS level_km"))
    )
    predictions = predict_sowing_days(trials, trials.filter("sowing_day IS NOT NULL"))
    return (
        join_group_columns(predictions, centres, _SUB_REGION_KEY, "neighbours")
        .select(
            "id_ensayo",
            when(col("neighbours") >= _MIN_NEIGHBOURS, distance_to_centre).alias(
                "neighbour_km"
            ),
            expr("abs(sowing_day - predicted_day) AS sowing_gap_days"),
        )
        .join(min_level_offsets, "id_ensayo", "left")
        .select("id_ensayo", *SIGNALS)
    )


def _build_histogram(signals: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the joint histogram of the log signals: bin values (NaN for null) and trial counts.

    This is safe to collect, as the earth's size and the season's length allow only a few thousand bins.
    """
    bins = [expr(f"rint(log1p({signal}) * {_BINS_PER_LOG_UNIT})") for signal in SIGNALS]
    histogram = np.array(signals.groupBy(*bins).count().collect(), dtype=float)
    histogram = histogram.reshape(-1, len(SIGNALS) + 1)
    histogram = histogram[np.lexsort(histogram.T)]
    return histogram[:, :-1] / _BINS_PER_LOG_UNIT, histogram[:, -1]


def _fit_mixture(log_signals: np.ndarray, counts: np.ndarray) -> _GaussianMixture:
    """Fit the mixture to the output of :func:`_build_histogram` by expectation-maximisation."""
    observed, log_signals = ~np.isnan(log_signals), np.nan_to_num(log_signals)
    prior_means = np.log1p(np.array(list(SIGNALS.values()), dtype=float).T)
    model = _GaussianMixture(
        np.array(_PRIOR_SHARES), prior_means, np.ones(len(SIGNALS))
    )
    for _ in range(_EM_ITERATIONS):
        prior_log_odds, slopes, midpoints = model.coefficients()
        log_odds = prior_log_odds + (observed * (log_signals - midpoints)) @ slopes
        p_misplaced = (1 + np.tanh(log_odds / 2)) / 2
        soft_counts = np.array([1 - p_misplaced, p_misplaced]) * counts

        means = (soft_counts @ log_signals + _PRIOR_TRIALS * prior_means) / (
            soft_counts @ observed + _PRIOR_TRIALS
        )
        sum_squares = sum(
            soft_counts[k] @ (observed * (log_signals - means[k]) ** 2) for k in (0, 1)
        )
        variances = (sum_squares + _PRIOR_TRIALS) / (counts @ observed + _PRIOR_TRIALS)
        model = _GaussianMixture(soft_counts.sum(axis=1) + 1, means, variances)
    return model
