"""Weighted, L2-regularised multinomial logistic regression over a distributed table.

Every pass sums the loss and its gradient on the executors and combines them in a tree;
Spark's driver holds only the coefficients, whose number is bounded by the vocabulary.
L-BFGS works on the features as they are. MLlib's solver divides each by its standard
deviation first, and as rare terms deviate hundreds of times less than common ones, it
doesn't converge on TF-IDF weights within any useful number of passes.
"""

from __future__ import annotations

import pickle
import warnings
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row

MAX_ITER = 1000
# The objective is strongly convex in the coefficients, with modulus 1: none of them is
# farther from the optimum than the norm of the gradient.
TOLERANCE = 1e-4
_MEMORY = 80  # steps that the estimate of the curvature remembers
_CURVATURE_STEPS = 15  # steps after which the curvature is taken anew; at first, when it changes most, a third of them
_COMMON_TERMS = 500  # terms whose joint curvature is taken, not only that of each
_DIRECT_SUMS = 32


# Some instances: the term and value of each non-zero entry, row by row, how many of them each row has, and each row's
# label and weight. Blocks are sent to Python on every pass, so they hold every entry once, in few bytes.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _block(instances: Sequence[Row]) -> Block:
    terms = np.concatenate([np.asarray(r.terms, np.int32) for r in instances])
    values = np.concatenate([np.asarray(r.values, np.float64) for r in instances])
    return (terms.astype(np.min_scalar_type(terms.max(initial=0))), values, np.array([len(r.terms) for r in instances]),
            np.array([r.label for r in instances]), np.array([r.weight for r in instances]))


def _blocks(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            yield pd.DataFrame({"block": [pickle.dumps(_block(list(batch.itertuples(index=False))))]})


def _log_shares(block: Block, coefs: np.ndarray) -> np.ndarray:
    """The logarithm of each label's probability (labels x rows)."""
    terms, values, lengths = block[:3]
    present, places = np.flatnonzero(lengths), terms.astype(np.intp)
    starts = (np.cumsum(lengths) - lengths)[present]
    scores = np.zeros((len(coefs), len(lengths)))
    if len(present):
        # Only differences between labels count, so the last one needs no sums.
        for score, factors in zip(scores, coefs[:-1] - coefs[-1]):
            score[present] = np.add.reduceat(values * factors.take(places), starts)
    scores += coefs[:, -1:] - coefs[-1, -1]
    scores -= scores.max(0)
    return scores - np.log(np.exp(scores).sum(0))


def _by_term(block: Block, factors: np.ndarray, size: int, power: int = 1) -> np.ndarray:
    """For each row of `factors` (one for each instance), the sums of value ** power x factor by term; last, of the factors."""
    terms, values, lengths = block[:3]
    places, values = terms.astype(np.intp), values ** power
    sums = np.array([np.bincount(places, values * np.repeat(f, lengths), size) for f in factors], np.float64)
    sums[:, -1] = factors.sum(1)
    return sums


def block_loss(block: Block, coefs: np.ndarray) -> np.ndarray:
    """The weighted cross-entropy of a block, followed by its flattened gradient.

    `coefs` has a row for each label and a column for each term; the last column holds the intercepts.
    """
    labels, weights = block[3:]
    shares = _log_shares(block, coefs)
    own = (labels, np.arange(len(labels)))
    loss = -weights @ shares[own]
    excess = np.exp(shares)
    excess[own] -= 1
    excess *= weights
    gradient = _by_term(block, excess[:-1], coefs.shape[1])
    return np.concatenate(([loss], gradient.ravel(), -gradient.sum(0)))  # over all labels it sums to zero


def block_curvature(block: Block, coefs: np.ndarray) -> np.ndarray:
    """The second derivative of a block's cross-entropy by each coefficient alone, flattened."""
    shares = np.exp(_log_shares(block, coefs))
    return _by_term(block, shares * (1 - shares) * block[4], coefs.shape[1], power=2).ravel()


def block_joint_curvature(block: Block, coefs: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The second derivatives of a block's cross-entropy by each two of the `chosen` columns, as a mean over the labels."""
    terms, values, lengths = block[:3]
    shares = np.exp(_log_shares(block, coefs))
    column = np.full(coefs.shape[1], -1)
    column[chosen] = np.arange(len(chosen))
    columns, rows = column[terms], np.repeat(np.arange(len(lengths)), lengths)
    known = columns >= 0
    table = np.zeros((len(lengths), len(chosen)))
    table[rows[known], columns[known]] = values[known]
    table[:, column[-1]] = 1  # the intercept
    table *= np.sqrt((shares * (1 - shares)).mean(0) * block[4])[:, None]
    return table.T @ table


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """The inverse of a small positive definite matrix, by elimination.

    NumPy's own may wait forever for its threads in a process that has started another, as Spark's driver has.
    """
    out = matrix.copy()
    for k in range(len(out)):
        pivot, row, column = out[k, k], out[k] / out[k, k], out[:, k].copy()
        out -= column[:, None] * row
        out[k], out[:, k] = row, -column / pivot
        out[k, k] = 1 / pivot
    return out


def _downhill(gradient: np.ndarray, steps: Iterable[tuple[np.ndarray, np.ndarray]],
              unbend: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The direction to the minimum, by the estimated curvature and what past steps (move, change of gradient) met."""
    direction, shares = -gradient, []
    for move, change in reversed(steps):
        shares.append(move @ direction / (move @ change))
        direction = direction - shares[-1] * change
    direction = unbend(direction)
    if steps:
        move, change = steps[-1]
        direction = direction * (move @ change / (change @ unbend(change)))
    for (move, change), share in zip(steps, reversed(shares)):
        direction = direction + (share - change @ direction / (move @ change)) * move
    return direction


def minimise(objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
             curvature: Callable[[np.ndarray], Callable[[np.ndarray], np.ndarray]], start: np.ndarray,
             tolerance: float = TOLERANCE, max_iter: int = MAX_ITER) -> np.ndarray:
    """Where the convex `objective` (value and gradient) is least, by L-BFGS with backtracking.

    `curvature` gives a function that multiplies by the inverse of a positive definite estimate of the second
    derivatives. Common terms have thousands of times the curvature of rare ones, and those that occur together
    far less in their difference than in their sum, the more so the more rows there are. With
    both in the estimate, the number of steps hardly grows with the rows.
    """
    at, (value, gradient) = start, objective(start)
    steps: deque = deque(maxlen=_MEMORY)
    for step in range(max_iter):
        if np.linalg.norm(gradient) <= tolerance:
            break
        if step % (_CURVATURE_STEPS if step >= _CURVATURE_STEPS else _CURVATURE_STEPS // 3) == 0:
            unbend = curvature(at)
        direction = _downhill(gradient, steps, unbend)
        length = 1.0
        while True:
            there = at + length * direction
            value_there, gradient_there = objective(there)
            # The last term allows for rounding once the value hardly falls.
            if value_there <= value + 1e-4 * length * (gradient @ direction) + 1e-12 * abs(value):
                break
            length /= 2
        move, change = there - at, gradient_there - gradient
        if move @ change > 0:
            steps.append((move, change))
        at, value, gradient = there, value_there, gradient_there
    if np.linalg.norm(gradient) > tolerance:
        warnings.warn(f"stopped after {max_iter} steps with a gradient of {np.linalg.norm(gradient):.2g}, "
                      f"above the tolerance of {tolerance:.2g}")
    return at


def fit(instances: DataFrame, labels: int, terms: int, tolerance: float = TOLERANCE,
        max_iter: int = MAX_ITER) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients (labels x terms) and intercepts that minimise the weighted cross-entropy plus half the squared coefficients.

    `instances` has (label int, weight double, terms array<int>, values array<double>). It should
    be a written table: blocks lost with an executor are read from it again.
    """
    context = instances.sparkSession.sparkContext
    # Every pass takes as long as its largest task, so the instances are dealt evenly.
    rows = instances.select("label", "weight", "terms", "values").repartition(context.defaultParallelism)
    blocks = rows.mapInPandas(_blocks, "block binary").rdd.map(lambda row: pickle.loads(row.block))
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)  # serialised blocks would be compressed, and read anew on every pass
    # A few partial sums go straight to the driver: a level of the tree takes longer than adding them.
    depth = 1 if blocks.getNumPartitions() <= _DIRECT_SUMS else 2
    shape = (labels, terms + 1)

    def total(of_block: Callable[..., np.ndarray], flat: np.ndarray, size: int | tuple[int, int], *more: np.ndarray) -> np.ndarray:
        sent = context.broadcast((flat.reshape(shape), *more))
        sums = blocks.treeAggregate(np.zeros(size), lambda sums, b: sums + of_block(b, *sent.value), np.add, depth)
        sent.destroy()
        return sums

    def objective(flat: np.ndarray) -> tuple[float, np.ndarray]:
        sums = total(block_loss, flat, 1 + flat.size)
        penalised = flat.reshape(shape).copy()
        penalised[:, -1] = 0
        return sums[0] + 0.5 * np.sum(penalised ** 2), sums[1:] + penalised.ravel()

    def curvature(flat: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        # All labels share an estimate. A term's coefficients sum to zero at the optimum, and so they do at every step then.
        single = total(block_curvature, flat, flat.size).reshape(shape).mean(0)[:-1] + 1
        chosen = np.append(np.argsort(-single, kind="stable")[:_COMMON_TERMS], terms)  # the last column: intercepts
        joint = total(block_joint_curvature, flat, (len(chosen), len(chosen)), chosen)
        joint[np.diag_indices_from(joint)] += np.append(np.ones(len(chosen) - 1), 1e-8)  # an intercept's may vanish
        inverse = _inverse(joint)

        def unbend(change: np.ndarray) -> np.ndarray:
            by_label = change.reshape(shape)
            out = by_label / np.append(single, 1)
            out[:, chosen] = np.einsum("lt,tu->lu", by_label[:, chosen], inverse)
            return out.ravel()

        return unbend

    best = minimise(objective, curvature, np.zeros(labels * (terms + 1)), tolerance, max_iter).reshape(shape)
    blocks.unpersist()
    return best[:, :-1], best[:, -1] - best[:, -1].mean()
