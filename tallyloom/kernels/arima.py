"""Fit seasonal ARIMA(p,1,q)(P,1,Q) models to a batch of time series segments and forecast them.

Coefficients minimise the conditional sum of squares (Box and Jenkins, 1970). Orders are searched
stepwise by AIC (Hyndman and Khandakar, 2008).
"""

from __future__ import annotations

import math
import warnings
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

# The orders p, q, P and Q. Coefficients are listed in the same sequence.
Orders = tuple[int, int, int, int]

# Autoregressive polynomials are 1 - a*B - ..., moving-average ones 1 + m*B + ...
SIGNS = np.array([-1.0, 1.0, -1.0, 1.0])
ZERO_ORDERS = (0, 0, 0, 0)
INITIAL_CANDIDATES = ((1, 0, 1, 0), (0, 1, 0, 1))
ORDER_STEPS = (
    (0, 0, 1, 0),
    (0, 0, 0, 1),
    (0, 0, 1, 1),
    (1, 0, 0, 0),
    (0, 1, 0, 0),
    (1, 1, 0, 0),
)
# A model's impulse response decays by at least this factor per step, reaching about 1e-9 after
# ``MAX_FILTER_LENGTH`` steps. A block with that much warm-up matches the full series' residuals.
DECAY_FACTOR = 0.999
MAX_FILTER_LENGTH = 21_000
MAX_FIT_STEPS = 200
MIN_IMPROVEMENT = 1e-5
MAX_FFT_POINTS_PER_BATCH = 2**14


class ArimaModel(NamedTuple):
    """A fitted model with its residual ``variance`` and ``deviance`` (-2 * log-likelihood).

    ``curvature`` is the Gauss-Newton Hessian ``J.T @ J``, where J is the Jacobian of the residuals.
    """

    orders: Orders
    coefficients: np.ndarray
    variance: float
    deviance: float
    curvature: np.ndarray
    converged: bool = True

    @property
    def aic(self) -> float:
        return self.deviance + 2 * (len(self.coefficients) + 1)

    @property
    def standard_errors(self) -> np.ndarray | None:
        """Coefficient standard errors; None if the Hessian is near-singular or variance is zero."""
        eigvals, eigvecs = np.linalg.eigh(self.curvature)
        is_estimable = (
            self.variance > 0 and (eigvals > 1e-12 * eigvals.max(initial=0)).all()
        )
        return (
            np.sqrt(self.variance * eigvecs**2 @ (1 / eigvals))
            if is_estimable
            else None
        )


class FitCandidate(NamedTuple):
    """Orders to fit to the segment at ``row``, warm-started from a previous model."""

    row: int
    orders: Orders
    start: ArimaModel


@dataclass
class OrderSearchState:
    """State of the stepwise order search for one segment."""

    best: ArimaModel
    tried: set[Orders] = field(default_factory=lambda: {ZERO_ORDERS})
    failures: int = 0
    complete: bool = True

    def next_candidates(
        self, max_orders: Orders, errors: int, max_fits: int
    ) -> list[Orders]:
        """Return untried neighbours of the best orders and mark them as tried.

        Candidates must have fewer coefficients than ``errors``, the number of residuals.
        """
        neighbours = [
            np.add(self.best.orders, np.multiply(ORDER_STEPS, sign)) for sign in (-1, 1)
        ]
        proposed = (
            np.concatenate(neighbours)
            if len(self.tried) > 1
            else np.array(INITIAL_CANDIDATES)
        )
        allowed = map(
            tuple,
            proposed[((proposed >= 0) & (proposed <= max_orders)).all(axis=1)].tolist(),
        )
        untried = [
            orders
            for orders in allowed
            if orders not in self.tried and sum(orders) < errors
        ]
        if len(untried) > (remaining_fits := max(0, max_fits - len(self.tried))):
            warnings.warn(f"an ARIMA search stopped at {max_fits} fits", stacklevel=2)
            untried, self.complete = untried[:remaining_fits], False
        self.tried.update(untried)
        return untried

    def consider(self, model: ArimaModel | None) -> None:
        """Keep ``model`` if it improves on the best AIC, or record a failure if it is None."""
        if model is None:
            self.failures += 1
        elif model.aic < self.best.aic:
            self.best = model

    def summary(self) -> tuple:
        """Return best-model stats, attempted and failed fit counts, and whether a limit was hit."""
        best = self.best
        stopped_early = not (self.complete and self.best.converged)
        stats = (
            best.orders,
            best.coefficients,
            best.standard_errors,
            best.variance,
            best.aic,
        )
        return *stats, len(self.tried), self.failures, stopped_early


class BatchFitter(ABC):
    """Fits models to a batch of series, accessing the data only through ``cross_products``.

    ``counts`` holds the number of one-step residuals in each series.
    """

    def __init__(self, counts: Sequence[int], season: int, max_order: int):
        self._counts = np.array(counts)
        self._max_order = max_order
        self._lags = np.outer([1, 1, season, season], np.arange(1, max_order + 1))

    @property
    def highest_orders(self) -> np.ndarray:
        """Maximum orders for each series, excluding lags too long to affect its residuals."""
        return (self._lags < self._counts[:, None, None]).sum(axis=2)

    @abstractmethod
    def cross_products(
        self, rows: np.ndarray, params: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return each row's Gram matrix of residuals and Jacobian columns selected by ``mask``."""

    def _in_use(self, orders: Orders | Sequence[Orders]) -> np.ndarray:
        """Return the mask of coefficients in use, shaped four polynomials by ``max_order`` lags."""
        return np.arange(self._max_order) < np.array(orders)[..., None]

    def _table(self, orders: Orders, coefficients: np.ndarray) -> np.ndarray:
        params = np.zeros(self._lags.shape)
        params[self._in_use(orders)] = coefficients
        return params

    def _fade(self, params: np.ndarray) -> np.ndarray:
        return _are_stable(params / DECAY_FACTOR**self._lags)

    def _model(
        self, row: int, orders: Orders, coefficients: np.ndarray, gram: np.ndarray
    ) -> ArimaModel:
        count = int(self._counts[row])
        variance = gram[0, 0] / count
        deviance = count * (math.log(2 * math.pi * max(variance, 1e-12)) + 1)
        return ArimaModel(orders, coefficients, variance, deviance, gram[1:, 1:])

    def without_terms(self) -> list[ArimaModel]:
        """Return the differencing-only baseline model for each series."""
        rows = np.arange(len(self._counts))
        params = np.zeros((len(rows), *self._lags.shape))
        gram = self.cross_products(rows, params, self._in_use(ZERO_ORDERS))
        return [self._model(row, ZERO_ORDERS, np.zeros(0), gram[row]) for row in rows]

    def fit(self, candidates: Sequence[FitCandidate]) -> list[ArimaModel]:
        """Fit candidates by damped Gauss-Newton, keeping each model stationary and invertible."""
        rows = np.array([candidate.row for candidate in candidates])
        free = self._in_use([candidate.orders for candidate in candidates])
        mask = free.any(axis=0)
        params = free * [
            self._table(start.orders, start.coefficients) for _, _, start in candidates
        ]
        params[~self._fade(params)] = 0.0
        gram = self.cross_products(rows, params, mask)
        damping = np.full(len(rows), 1e-3)
        active = np.flatnonzero(gram[:, 0, 0])
        for _ in range(MAX_FIT_STEPS):
            steps, gains = _compute_damped_steps(
                gram[active], free[active][:, mask], damping[active]
            )
            active = active[gains >= MIN_IMPROVEMENT]
            steps = steps[gains >= MIN_IMPROVEMENT]
            if not len(active):
                break
            proposed = params[active]
            proposed[:, mask] -= steps
            stable = self._fade(proposed)
            new_gram = self.cross_products(rows[active[stable]], proposed[stable], mask)
            accepted = new_gram[:, 0, 0] < gram[active[stable], 0, 0]
            improved = active[stable][accepted]
            params[improved], gram[improved] = (
                proposed[stable][accepted],
                new_gram[accepted],
            )
            damping[active] *= 8
            damping[improved] /= 24
        if len(active):
            warnings.warn(
                f"an ARIMA fit still moved after {MAX_FIT_STEPS} steps", stacklevel=2
            )
        gram_mask = np.insert(free[:, mask], 0, True, axis=1)
        models = [
            self._model(
                row, orders, params[i][free[i]], gram[i][gram_mask[i]][:, gram_mask[i]]
            )
            for i, (row, orders, _) in enumerate(candidates)
        ]
        for i in active:
            models[i] = models[i]._replace(converged=False)
        return models

    def search(self, max_fits: int) -> list[OrderSearchState]:
        """Run the stepwise order search for all series, batching each step's candidates."""
        states = [OrderSearchState(model) for model in self.without_terms()]
        max_orders = self.highest_orders
        while candidates := [
            FitCandidate(row, orders, state.best)
            for row, state in enumerate(states)
            for orders in state.next_candidates(
                max_orders[row], self._counts[row], max_fits
            )
        ]:
            for candidate, model in zip(
                candidates, self._fit_or_warn(candidates), strict=True
            ):
                states[candidate.row].consider(model)
        return states

    def _fit_or_warn(
        self, candidates: Sequence[FitCandidate]
    ) -> list[ArimaModel | None]:
        try:
            return self.fit(candidates)
        except (np.linalg.LinAlgError, ArithmeticError) as error:
            if len(candidates) > 1:
                return [self._fit_or_warn([candidate])[0] for candidate in candidates]
            warnings.warn(
                f"ARIMA orders {candidates[0].orders} failed to fit: {error}",
                stacklevel=2,
            )
            return [None]


class SegmentBatch(BatchFitter):
    """A batch of contiguous series segments prepared for vectorised lag polynomial filtering.

    Filtering uses FFT convolution. Transforms are evaluated on a circle slightly inside the unit
    circle, which makes circular wrap-around negligible. The first ``warmup`` values of a segment
    are filtered but excluded from its cross products.
    """

    def __init__(
        self,
        segments: Sequence[np.ndarray],
        season: int,
        max_order: int,
        warmup: int = 0,
    ):
        super().__init__(
            [len(values) - season - 1 for values in segments], season, max_order
        )
        fft_size = _get_fft_size(int(self._counts.max()))
        times = np.arange(fft_size // 3)
        radius = 1e-12 ** (1 / fft_size)
        differences = np.zeros((len(segments), len(times)))
        for row, first_diff in enumerate(map(np.diff, segments)):
            differences[row, : self._counts[row]] = (
                first_diff[season:] - first_diff[:-season]
            )
        self._transforms = np.fft.rfft(differences * radius**times, fft_size)
        self._counted = (times >= warmup - season - 1) & (times < self._counts[:, None])
        self._undamping = radius**-times
        contour = radius * np.exp(-2j * np.pi * np.fft.rfftfreq(fft_size))
        self._terms = SIGNS[:, None, None] * contour ** self._lags[:, :, None]

    def _filtered(self, rows: Sequence[int], params: np.ndarray) -> np.ndarray:
        """Return the residuals, followed by the residuals inverse-filtered by each polynomial.

        Negating a filtered series and shifting it by a coefficient's lag gives the derivative of
        the residuals with respect to that coefficient.
        """
        polynomials = 1 + params.swapaxes(0, 1) @ self._terms
        inverses = np.reciprocal(polynomials)
        ar_filtered = self._transforms[rows] * polynomials[0] * polynomials[2]
        residuals = ar_filtered * inverses[1] * inverses[3]
        time_domain = np.fft.irfft(
            np.concatenate([residuals[None], residuals * inverses])
        )
        return time_domain[:, :, : len(self._undamping)] * self._undamping

    def cross_products(
        self, rows: np.ndarray, params: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        filtered, (poly_idx, lag_idx) = self._filtered(rows, params), np.nonzero(mask)
        columns = np.zeros((1 + len(poly_idx), *filtered.shape[1:]))
        columns[0] = filtered[0]
        for column, polynomial, lag in zip(
            columns[1:], poly_idx, self._lags[poly_idx, lag_idx], strict=True
        ):
            column[:, lag:] = -filtered[1 + polynomial, :, :-lag]
        columns *= self._counted[rows]
        return columns.transpose(1, 0, 2) @ columns.transpose(1, 2, 0)

    def errors(self, row: int, orders: Orders, coefficients: np.ndarray) -> np.ndarray:
        """Return a model's one-step residuals for one segment."""
        filtered = self._filtered([row], self._table(orders, coefficients)[None])
        return filtered[0, 0, : self._counts[row]]


def _get_fft_size(count: int) -> int:
    return max(256, 1 << (3 * count - 1).bit_length())


def _compute_damped_steps(
    gram: np.ndarray, free: np.ndarray, damping: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each model's step in its ``free`` coefficients and predicted relative RSS decrease."""
    rss = gram[:, 0, 0]
    gradients = gram[:, 1:, 0] * free
    hessians = gram[:, 1:, 1:] * free[:, :, None] * free[:, None, :]
    ridges = np.multiply.outer(damping * rss, np.eye(free.shape[1]))
    steps = np.linalg.solve(hessians + ridges, gradients[:, :, None])[:, :, 0]
    return steps, (steps * gradients).sum(axis=1) / rss


def _are_stable(params: np.ndarray) -> np.ndarray:
    """Check whether each model's polynomial roots all lie outside the unit circle (Schur-Cohn)."""
    coefs = SIGNS[:, None] * params
    stable = np.full((*params.shape[:2], 1), True)
    while coefs.shape[2]:
        stable &= np.abs(coefs[:, :, -1:]) < 1
        coefs, reflection = coefs[:, :, :-1], coefs[:, :, -1:] * stable
        coefs = (coefs - reflection * coefs[:, :, ::-1]) / (1 - reflection**2)
    return stable.all(axis=(1, 2))


def search_orders(
    segments: Sequence[np.ndarray], season: int, max_order: int, max_fits: int
) -> list[OrderSearchState]:
    """Return each segment's final order search state, batching segments of similar length."""
    rows_by_fft_size, results = defaultdict(list), {}
    for row, values in enumerate(segments):
        rows_by_fft_size[_get_fft_size(len(values) - season - 1)].append(row)
    for fft_size, rows in rows_by_fft_size.items():
        batch_size = max(1, MAX_FFT_POINTS_PER_BATCH // fft_size)
        for start in range(0, len(rows), batch_size):
            batch_rows = rows[start : start + batch_size]
            batch = SegmentBatch(
                [segments[row] for row in batch_rows], season, max_order
            )
            results.update(zip(batch_rows, batch.search(max_fits), strict=True))
    return [results[row] for row in range(len(segments))]


def _build_state_space(
    values: np.ndarray, season: int, orders: Orders, coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the transition matrix and initial state vector for forecasting.

    The state holds the latest values followed by the latest residuals, both newest first. After
    each transition, its first entry is the next forecast.
    """

    def lag_polynomial(terms: np.ndarray, lag: int) -> np.ndarray:
        coefs = np.zeros(lag * len(terms) + 1)
        coefs[::lag] = [1.0, *terms]
        return coefs

    def take_latest(history: np.ndarray, count: int) -> np.ndarray:
        return np.concatenate([history[::-1], np.zeros(count)])[:count]

    ar, ma, seasonal_ar, seasonal_ma = np.split(coefficients, np.cumsum(orders)[:-1])
    diff_poly = np.convolve(
        lag_polynomial(-np.ones(1), 1), lag_polynomial(-np.ones(1), season)
    )
    ar_poly = np.convolve(lag_polynomial(-ar, 1), lag_polynomial(-seasonal_ar, season))
    ar_coefs = -np.convolve(diff_poly, ar_poly)[1:]
    ma_coefs = np.convolve(lag_polynomial(ma, 1), lag_polynomial(seasonal_ma, season))[
        1:
    ]
    residuals = SegmentBatch([values], season, max(orders)).errors(
        0, orders, coefficients
    )

    state = np.concatenate(
        [take_latest(values, len(ar_coefs)), take_latest(residuals, len(ma_coefs))]
    )
    transition = np.eye(len(state), k=-1)
    transition[len(ar_coefs) : len(ar_coefs) + 1] = 0.0
    transition[0] = np.concatenate([ar_coefs, ma_coefs])
    return transition, state


def forecast(
    values: np.ndarray,
    orders: Orders,
    coefficients: np.ndarray,
    offset: int,
    count: int,
    season: int,
) -> np.ndarray:
    """Return ``count`` forecasts, skipping the first ``offset`` steps without computing them."""
    transition, state = _build_state_space(values, season, orders, coefficients)
    if offset:
        state = np.linalg.matrix_power(transition, offset) @ state
    forecasts = np.empty(count)
    for step in range(count):
        state = transition @ state
        forecasts[step] = state[0]
    return forecasts
