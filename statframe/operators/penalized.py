"""Penalized logistic regression: every fold and every penalty fitted in shared passes over the rows.

Cross-validating a path of penalties means many fits of one small model.  All
of them take proximal Newton steps side by side: a pass over the packed rows
returns each fit's likelihood, gradient and information, and the Spark driver
solves the small penalized quadratic problems, all at once.  Fits that have
settled leave the passes, and fits that leave out a fold start from those of all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.operators import blocks
from statframe.operators.models import Design, column_moments

# Rows evaluated at once for all fits within a task; few enough for a processor's cache, and for a product of as many twos.
CHUNK_ROWS = 128


@dataclass
class LogisticPath:
    """Fits of a 0/1 response along descending penalties."""

    names: list[str]             # "(Intercept)" then the design's columns
    penalties: np.ndarray
    estimates: np.ndarray        # penalties x names, in the columns' own units
    error: np.ndarray            # mean held-out -2 log-likelihood per penalty; empty without folds
    error_spread: np.ndarray     # its standard error over the folds

    @property
    def best(self) -> int:
        """The penalty with the least held-out error; of equal ones the largest."""
        return int(np.argmin(self.error))


def _standard(rows: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Intercept and scaled columns; a constant column becomes zeros."""
    z = np.ones((len(rows), len(mean) + 1))
    z[:, 1:] = np.where(scale > 0, (rows - mean) / np.where(scale > 0, scale, 1.0), 0.0)
    return z


def _fold_sums(rows: np.ndarray, mean: np.ndarray, scale: np.ndarray, folds: int) -> np.ndarray:
    """Per fold: sums of [1, z], of their squares and of their products with the response."""
    z, out = _standard(rows[:, 2:], mean, scale), np.zeros((folds, 3, len(mean) + 1))
    for fold in np.unique(rows[:, 0]).astype(int):
        at = rows[:, 0] == fold
        out[fold] = z[at].sum(0), (z[at] ** 2).sum(0), rows[at, 1] @ z[at]
    return out.ravel()


def _likelihood_sums(rows: np.ndarray, mean: np.ndarray, scale: np.ndarray, theta: np.ndarray,
                     left_out: np.ndarray) -> np.ndarray:
    """Per fit: held-out and training loss, gradient and upper half of the information, of the training rows.

    Rows go fold by fold, so that a fit's held-out rows need no more than their
    loss.  Whatever is linear in the predictor comes from sums of the columns.
    """
    terms = theta.shape[1]
    a, b = np.triu_indices(terms)
    out = np.zeros((len(theta), 2 + terms + len(a)))
    for fold in np.unique(rows[:, 0]):
        own = rows[rows[:, 0] == fold]
        for held in (True, False):
            fits = np.flatnonzero((left_out == fold) == held)
            if not len(fits):
                continue
            sums, chosen = np.zeros((len(fits), out.shape[1])), theta[fits].T
            for at in range(0, len(own), CHUNK_ROWS):
                z, y = _standard(own[at:at + CHUNK_ROWS, 2:], mean, scale), own[at:at + CHUNK_ROWS, 1]
                centred = (0.5 - y) @ z
                eta = z @ chosen
                size = np.abs(eta)
                tail = np.exp(-size)
                above = 1 + tail  # at most 2, so the product over a chunk stays finite
                sums[:, 0 if held else 1] += np.log(above.prod(0)) + size.sum(0) / 2 + centred @ chosen
                if held:
                    continue
                tail /= above  # the probability of the less likely response
                sums[:, 2:2 + terms] += np.copysign(0.5 - tail, eta).T @ z + centred
                tail *= 1 - tail
                sums[:, 2 + terms:] += tail.T @ (z[:, a] * z[:, b])
            out[fits] += sums
    return out.ravel()


def penalized_newton_points(theta: np.ndarray, gradient: np.ndarray, info: np.ndarray, l1: np.ndarray, l2: np.ndarray,
                            tol: float = 1e-12, sweeps: int = 20_000) -> np.ndarray:
    """For each fit, the minimum of its quadratic model plus sum l1 |t| + l2 t^2 / 2, by coordinate descent.

    All arguments hold one fit per row.  An infinite ``l1`` keeps a coefficient at 0.
    """
    new, todo = theta.copy(), np.arange(len(theta))
    for _ in range(sweeps):
        change = np.zeros(len(todo))
        point, h = new[todo], info[todo]
        for j in range(theta.shape[1]):
            curve = np.maximum(h[:, j, j], 1e-12)
            slope = gradient[todo, j] + np.einsum("mk,mk->m", h[:, j], point - theta[todo])
            pull = curve * point[:, j] - slope
            moved = np.sign(pull) * np.maximum(np.abs(pull) - l1[todo, j], 0) / (curve + l2[todo, j])
            change = np.maximum(change, np.abs(moved - point[:, j]) * np.sqrt(curve))
            point[:, j] = moved
        new[todo] = point
        todo = todo[change > tol]
        if not len(todo):
            return new
    raise ValueError(f"penalized model: a Newton step did not settle in {sweeps} sweeps")


def logistic_path(frame: DataFrame, design: Design, alpha: float = 1.0, penalties: np.ndarray | None = None,
                  fold_col: str | None = None, folds: int = 10, n_penalties: int = 100, max_steps: int = 200) -> LogisticPath:
    """Minimize mean negative log-likelihood + penalty * sum(alpha s|b| + (1 - alpha)/2 (s b)^2) for each penalty.

    ``frame`` and ``design`` come from ``models.model_frame``; the response is 0
    or 1.  s is a column's standard deviation (divisor n) over the rows fitted,
    the intercept is free, and a constant column gets 0.  Without ``penalties``,
    ``n_penalties`` run evenly in the logarithm from the smallest one that
    leaves only the intercept down to its 10,000th part (its 100th part where
    there are no more rows than columns).

    ``fold_col`` holds 0 to ``folds`` - 1.  Each fold is then predicted from
    the others at every penalty; one whose other rows all have the same
    response is not used.  A response other than 0 and 1, or with only one of
    them, raises ValueError.
    """
    p = len(design.names)
    fold = F.col(fold_col) if fold_col else F.lit(0)
    folds = folds if fold_col else 1
    packed = blocks.pack(frame, [fold, F.col("_y"), *[F.col(f"_x{i}") for i in range(p)]])
    try:
        if frame.where(~F.col("_y").isin(0.0, 1.0)).limit(1).count():
            raise ValueError("logistic model: responses must be 0 or 1")
        mean, scale, n = column_moments(frame, p)
        per_fold = blocks.add_up(packed, p + 2, lambda rows: _fold_sums(rows, mean, scale, folds),
                                 folds * 3 * (p + 1)).reshape(folds, 3, p + 1)
        total = per_fold.sum(0)
        if not 0 < total[2, 0] < n:
            raise ValueError("logistic model: both responses must occur")
        training = np.concatenate((total[None], total - per_fold)) if fold_col else total[None]
        size, ones = training[:, 0, 0], training[:, 2, 0]
        usable = np.flatnonzero((ones > 0) & (ones < size))
        spread = np.sqrt(np.maximum(training[:, 1] / np.maximum(size, 1)[:, None]
                                    - (training[:, 0] / np.maximum(size, 1)[:, None]) ** 2, 0))
        spread[spread < 1e-9] = 0
        if penalties is None:
            pull = np.abs(total[2] - total[0] * ones[0] / n)[1:] / n
            largest = float((pull / np.where(spread[0, 1:] > 0, spread[0, 1:], np.inf)).max(initial=0)) / max(alpha, 1e-3)
            largest *= 1 + 1e-10  # so that rounding leaves no coefficient at the largest penalty
            penalties = max(largest, 1e-12) * (1e-4 if n > p else 1e-2) ** np.linspace(0, 1, n_penalties)
        penalties = np.asarray(penalties, float)

        a, b = np.triu_indices(p + 1)

        def without_each_fold(theta: np.ndarray) -> np.ndarray:
            """What a pass returns for all fits that leave out a fold, if they share the coefficients of each penalty."""
            fits = len(theta)
            sums = blocks.add_up(packed, p + 2, lambda rows: np.concatenate(
                [_likelihood_sums(rows[rows[:, 0] == k], mean, scale, theta, np.full(fits, -1)) for k in range(folds)]),
                folds * fits * (2 + p + 1 + len(a))).reshape(folds, fits, -1)
            others = sums.sum(0) - sums
            others[:, :, 0] = sums[:, :, 1]
            return others[usable[1:] - 1].reshape(-1, sums.shape[2])

        def settle(training_set: np.ndarray, theta: np.ndarray, shared: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
            """Coefficients and held-out loss of the fits of each training set (0: all rows) at every penalty.

            ``shared`` holds the sums at ``theta``, if they are known.
            """
            which, lam = np.repeat(training_set, len(penalties)), np.tile(penalties, len(training_set))[:, None]
            m, s = size[which], spread[which]
            l1 = np.where(s > 0, lam * alpha * s, np.inf)
            l2 = lam * (1 - alpha) * s ** 2
            l1[:, 0] = l2[:, 0] = 0

            def price(fit: np.ndarray, theta: np.ndarray) -> np.ndarray:
                return (np.where(theta != 0, l1[fit], 0) * np.abs(theta) + l2[fit] * theta ** 2 / 2).sum(1)

            if (theta[np.isinf(l1)] != 0).any():  # a column is constant in some training set
                theta, shared = np.where(np.isinf(l1), 0.0, theta), None
            step, promised = np.zeros_like(theta), np.zeros(len(which))
            held, goal, length = np.zeros(len(which)), np.full(len(which), np.inf), np.ones(len(which))
            todo = np.arange(len(which))
            for _ in range(max_steps):
                tried = theta[todo] + length[todo, None] * step[todo]
                sums = shared if shared is not None else blocks.add_up(
                    packed, p + 2, lambda rows: _likelihood_sums(rows, mean, scale, tried, which[todo] - 1),
                    len(todo) * (2 + p + 1 + len(a))).reshape(len(todo), -1)
                shared = None
                reached = sums[:, 1] / m[todo] + price(todo, tried)
                better = reached <= goal[todo] + 1e-4 * length[todo] * promised[todo] + 1e-13 * np.abs(reached)
                length[todo[~better]] /= 2
                fit, sums = todo[better], sums[better]
                theta[fit], goal[fit], held[fit], length[fit] = tried[better], reached[better], sums[:, 0], 1.0
                gradient, info = sums[:, 2:p + 3] / m[fit, None], np.zeros((len(fit), p + 1, p + 1))
                info[:, a, b] = info[:, b, a] = sums[:, p + 3:] / m[fit, None]
                target = penalized_newton_points(theta[fit], gradient, info, l1[fit], l2[fit])
                step[fit] = target - theta[fit]
                promised[fit] = (gradient * step[fit]).sum(1) + price(fit, target) - price(fit, theta[fit])
                settled = fit[promised[fit] > -1e-13]
                theta[settled] += step[settled]
                todo = np.setdiff1d(todo, settled)
                if not len(todo):
                    return theta, held
            raise ValueError(f"logistic model: not settled after {max_steps} steps")

        start = np.zeros((len(penalties), p + 1))
        start[:, 0] = np.log(ones[0] / (n - ones[0]))
        final, _ = settle(usable[:1], start)
        # Leaving out a fold changes little, so its fits start from those of all rows.
        held = (settle(usable[1:], np.tile(final, (len(usable) - 1, 1)), without_each_fold(final))[1]
                if len(usable) > 1 else np.zeros(0))
    finally:
        packed.unpersist()

    slopes = np.where(scale > 0, final[:, 1:] / np.where(scale > 0, scale, 1.0), 0.0)
    estimates = np.column_stack((final[:, 0] - slopes @ mean, slopes))
    share = np.array([per_fold[t - 1, 0, 0] for t in usable[1:]])
    seen = share > 0
    deviance = 2 * held.reshape(len(usable) - 1, len(penalties))[seen] / share[seen, None]
    if not len(deviance):
        return LogisticPath(["(Intercept)", *design.names], penalties, estimates, np.zeros(0), np.zeros(0))
    weight = share[seen] / share[seen].sum()
    error = weight @ deviance
    spread_of_error = np.sqrt(weight @ (deviance - error) ** 2 / max(len(deviance) - 1, 1))
    return LogisticPath(["(Intercept)", *design.names], penalties, estimates, error, spread_of_error)
