"""A slow, point-by-point reference implementation of STL, used to validate the vectorised version."""

import statistics
from collections import defaultdict


def _weight(distance: float, bandwidth: float, power: int) -> float:
    if distance <= 0.001 * bandwidth:
        return 1.0
    return (
        (1 - (distance / bandwidth) ** power) ** power
        if distance <= 0.999 * bandwidth
        else 0.0
    )


def _loess_fit_at(
    x: int, values: list, span: int, robustness_weights: list
) -> float | None:
    candidates = range(max(0, x - span), min(len(values), x + span + 1))
    neighbors = sorted(candidates, key=lambda i: abs(i - x))[:span]
    bandwidth = max(abs(i - x) for i in neighbors) + max(span - len(values), 0) // 2
    weights = {
        i: _weight(abs(i - x), bandwidth, 3) * robustness_weights[i] for i in neighbors
    }
    total_weight = sum(weights.values())
    if total_weight == 0:
        return None
    mean_x = sum(weight * i for i, weight in weights.items()) / total_weight
    mean_y = sum(weight * values[i] for i, weight in weights.items()) / total_weight
    variance = (
        sum(weight * (i - mean_x) ** 2 for i, weight in weights.items()) / total_weight
    )
    if variance**0.5 <= 0.001 * (len(values) - 1):
        return mean_y
    covariance = (
        sum(
            weight * (i - mean_x) * (values[i] - mean_y)
            for i, weight in weights.items()
        )
        / total_weight
    )
    return mean_y + covariance / variance * (x - mean_x)


def _loess_smooth(values: list, span: int, robustness_weights: list) -> list:
    fits = [
        _loess_fit_at(x, values, span, robustness_weights) for x in range(len(values))
    ]
    return [value if fit is None else fit for value, fit in zip(values, fits)]


def _moving_average(values: list, window: int) -> list:
    return [
        sum(values[start : start + window]) / window
        for start in range(len(values) - window + 1)
    ]


def stl(counts: list, robust_iterations: int = 15) -> tuple[list, list, list]:
    """Decompose monthly counts into trend, seasonal and residual components."""
    n = len(counts)
    trend, robustness_weights = [0.0] * n, [1.0] * n
    for _ in range(robust_iterations + 1):
        for _ in range(2):
            cycle = [0.0] * (n + 24)
            for month in range(12):
                values, weights = [
                    y - t for y, t in zip(counts[month::12], trend[month::12])
                ], robustness_weights[month::12]
                smoothed = _loess_smooth(values, 7, weights)
                first, last = (
                    _loess_fit_at(x, values, 7, weights) for x in (-1, len(values))
                )
                cycle[month::12] = [
                    smoothed[0] if first is None else first,
                    *smoothed,
                    smoothed[-1] if last is None else last,
                ]
            low_pass = _loess_smooth(
                _moving_average(_moving_average(_moving_average(cycle, 12), 12), 3),
                13,
                [1.0] * n,
            )
            seasonal = [c - low for c, low in zip(cycle[12:], low_pass)]
            trend = _loess_smooth(
                [y - s for y, s in zip(counts, seasonal)], 23, robustness_weights
            )
        residual = [y - t - s for y, t, s in zip(counts, trend, seasonal)]
        median_abs_residual = statistics.median(map(abs, residual))
        if median_abs_residual < 1e-6:
            break
        robustness_weights = [
            _weight(abs(r), 6 * median_abs_residual, 2) for r in residual
        ]
    return trend, seasonal, residual


class ScoredSeries:
    """A time series of (year, month, count) tuples and its STL decomposition."""

    def __init__(self, months: list[tuple], robust_iterations: int = 15):
        self.months = sorted(months)
        self.trend, self.season, self.residual = stl(
            [count for _, _, count in self.months], robust_iterations
        )
        self.mean, self.std = statistics.fmean(self.residual), statistics.pstdev(
            self.residual
        )

    def sides(self, threshold: float = 2) -> list[int]:
        """Return each month's anomaly direction: 1 for high, -1 for low, 0 for no anomaly."""
        limit = threshold * self.std + 1e-6
        return [
            (r - self.mean > limit) - (self.mean - r > limit) for r in self.residual
        ]

    def summary(self) -> tuple:
        return len(self.months), sum(map(abs, self.sides())), self.mean, self.std


def group_series(counts: list[tuple]) -> dict[tuple, list]:
    """Group (*key, year, month, count) rows by key, skipping rows that contain nulls."""
    series = defaultdict(list)
    for row in counts:
        if None not in row:
            series[row[:-3]].append(row[-3:])
    return series


def score_all(counts: list[tuple]) -> dict[tuple, ScoredSeries]:
    return {
        key: ScoredSeries(months)
        for key, months in group_series(counts).items()
        if len(months) >= 24
    }
