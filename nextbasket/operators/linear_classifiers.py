"""Many binary linear classifiers over the same 0/1 features, fitted and applied together.

The classifiers are the columns of one matrix: a weight for every feature and,
in the last row, the intercept. One pass over the examples gives the gradients
of all of them, so a thousand targets and penalties cost as many Spark jobs as
one. Examples are ``(user_key, features, labels)`` with the numbers of the
features and targets that hold for a user.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

# Examples turned into a dense matrix at once.
ROWS = 1024
# Earlier steps that the quasi-Newton method remembers.
MEMORY = 12
CLIP = 1e-6


def _matrix(lists: pa.Array, columns: int) -> np.ndarray:
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lists), columns))
    matrix[np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy(zero_copy_only=False).astype(int)] = 1
    return matrix


def _blocks(batches: Iterator[pa.RecordBatch], n_features: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            part = batch.slice(at, ROWS)
            x = _matrix(part.column("features"), n_features + 1)
            x[:, -1] = 1
            yield part, x


def _summed(examples: DataFrame, n_features: int, shape: tuple[int, int], add) -> np.ndarray:
    """The sum of the matrices ``add(part, x)`` over all blocks of examples."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for part, x in _blocks(batches, n_features):
            total = add(part, x) + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(shape[0], dtype=np.int32)), pa.FixedSizeListArray.from_arrays(
                pa.array(total.ravel()), shape[1]).cast(pa.list_(pa.float64()))], ["row", "values"])

    out = np.zeros(shape)
    for row in examples.mapInArrow(run, "row int, values array<double>").groupBy("row") \
            .agg(Summarizer.sum(array_to_vector("values")).alias("sum")).collect():
        out[row["row"]] = row["sum"].toArray()
    return out


def probabilities(z: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -z))


def _newton_like(slope: np.ndarray, memory: list[tuple[np.ndarray, np.ndarray, np.ndarray]], start) -> np.ndarray:
    """The slopes times the inverse curvature that earlier steps and changes of slope suggest (two-loop recursion)."""
    shares = []
    for step, change, weight in reversed(memory):
        shares.append(weight * (step * slope).sum(axis=0))
        slope = slope - shares[-1] * change
    slope = start(slope)
    for step, change, weight in memory:
        slope = slope + (shares.pop() - weight * (change * slope).sum(axis=0)) * step
    return slope


def fit_logistic(examples: DataFrame, n_features: int, targets: range, penalties: list[float],
                 tolerance: float = 3e-7, most_passes: int = 300) -> np.ndarray:
    """Logistic regressions of every target under every penalty, as a matrix of shape (penalties, n_features + 1, targets).

    Each minimizes the mean log-loss plus half the penalty times the squared
    weights; the intercept is free. A target whose labels are all equal gets an
    infinite intercept. All targets take limited-memory quasi-Newton steps side
    by side, starting from the features' common second moments, until no
    gradient exceeds ``tolerance``.
    """
    size, n_targets = n_features + 1, len(targets)
    first, wanted = targets.start, max(targets.stop, 1)

    def moments(part: pa.RecordBatch, x: np.ndarray) -> np.ndarray:
        return np.hstack([x.T @ x, x.T @ _matrix(part.column("labels"), wanted)[:, first:]])

    sums = _summed(examples, n_features, (size, size + n_targets), moments)
    n, positives = sums[-1, size - 1], sums[-1, size:]
    curves, turn = np.linalg.eigh(sums[:, :size] / max(n, 1))
    share = np.tile(positives / max(n, 1), len(penalties))
    penalty = np.repeat(np.asarray(penalties, float), n_targets)
    open_ = (share > 0) & (share < 1)
    w = np.zeros((size, len(share)))
    w[-1, open_] = np.log(share[open_] / (1 - share[open_]))
    w[-1, ~open_] = np.where(share[~open_] > 0, np.inf, -np.inf)
    bend = np.maximum(share * (1 - share), 1e-9)
    trial, length = w.copy(), np.ones(len(share))
    slopes, losses, moves = np.zeros_like(w), np.full(len(share), np.inf), np.zeros_like(w)
    memory: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for _ in range(most_passes if n else 0):
        at = np.flatnonzero(open_)
        if not len(at):
            break
        here, column = trial[:, at], at % n_targets

        def gradient(part: pa.RecordBatch, x: np.ndarray) -> np.ndarray:
            y = _matrix(part.column("labels"), wanted)[:, first:][:, column]
            z = x @ here
            return np.vstack([x.T @ (probabilities(z) - y), (np.logaddexp(0, z) - y * z).sum(axis=0)])

        found = _summed(examples, n_features, (size + 1, len(at)), gradient) / n
        slope = found[:-1]
        slope[:-1] += penalty[at] * here[:-1]
        loss = found[-1] + penalty[at] / 2 * (here[:-1] ** 2).sum(axis=0)
        # A step that does not lower the loss is taken again at half its length.
        good = loss <= losses[at] + 1e-4 * length[at] * (slopes[:, at] * moves[:, at]).sum(axis=0) + 1e-14
        better = at[good]
        step, change, weight = np.zeros_like(w), np.zeros_like(w), np.zeros(len(share))
        if np.isfinite(losses[better]).any():
            step[:, better], change[:, better] = trial[:, better] - w[:, better], slope[:, good] - slopes[:, better]
            along = (step * change).sum(axis=0)
            weight = np.divide(1, along, out=weight, where=along > 1e-20)
            memory = [*memory[1 - MEMORY:], (step, change, weight)]
        w[:, better], slopes[:, better], losses[better] = trial[:, better], slope[:, good], loss[good]
        open_[better[np.abs(slope[:, good]).max(axis=0, initial=0) < tolerance]] = False
        length[at] = np.where(good, 1, length[at] / 2)
        open_[at[length[at] < 1e-6]] = False
        moves[:, better] = -_newton_like(slopes[:, better], [(s[:, better], c[:, better], r[better]) for s, c, r in memory],
                                         lambda g: turn @ ((turn.T @ g) / (np.maximum(curves, 0)[:, None] * bend[better] + penalty[better])))
        trial[:, at] = w[:, at] + length[at] * moves[:, at]
    return w.reshape(size, len(penalties), n_targets).transpose(1, 0, 2)


def log_losses(examples: DataFrame, n_features: int, targets: range, models: list[np.ndarray]) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of examples, each target's positives, and each model's mean log-loss per target (rows: models)."""
    first, wanted = targets.start, max(targets.stop, 1)

    def add(part: pa.RecordBatch, x: np.ndarray) -> np.ndarray:
        y = _matrix(part.column("labels"), wanted)[:, first:]
        given = [np.clip(probabilities(_log_odds(x, m)), CLIP, 1 - CLIP) for m in models]
        return np.vstack([np.full(len(targets), len(x)), y.sum(axis=0), *(-np.log(np.where(y == 1, p, 1 - p)).sum(axis=0) for p in given)])

    sums = _summed(examples, n_features, (2 + len(models), len(targets)), add)
    n = int(sums[0, 0]) if len(targets) else 0
    return n, sums[1].astype(int), sums[2:] / n if n else np.full((len(models), len(targets)), np.nan)


def _log_odds(x: np.ndarray, model: np.ndarray) -> np.ndarray:
    return x[:, :-1] @ model[:-1] + model[-1]


def best_targets(examples: DataFrame, n_features: int, model: np.ndarray, k: int, decimals: int = 9) -> DataFrame:
    """``(user_key, target, z, score)``: each user's ``k`` most probable columns of ``model``, ties to the first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _blocks(batches, n_features):
            z = _log_odds(x, model)
            top = np.argsort(-np.round(z, decimals), axis=1, kind="stable")[:, :k]
            z = np.take_along_axis(z, top, axis=1).ravel()
            yield pa.RecordBatch.from_arrays(
                [part.column("user_key").take(pa.array(np.repeat(np.arange(len(part)), top.shape[1]))), pa.array(top.ravel().astype(np.int32)),
                 pa.array(z), pa.array(probabilities(z))], ["user_key", "target", "z", "score"])

    user = examples.schema["user_key"].dataType.simpleString()
    return examples.mapInArrow(run, f"user_key {user}, target int, z double, score double")
