"""The solver's sums over blocks, and the number of passes it takes."""

from __future__ import annotations

import pickle

import numpy as np
from pyspark.sql import Row

from revlens.operators import solver


def _instances(rows: int, terms: int) -> list[Row]:
    """Made-up instances; every fifth has no terms, and low terms are far more frequent than high ones."""
    draw = np.random.default_rng(3)
    out = []
    for i in range(rows):
        chosen = np.unique((terms * draw.random(6) ** 4).astype(int)) if i % 5 else np.zeros(0, int)
        out.append(Row(label=int(draw.integers(3)), weight=float(1 + i % 4), terms=chosen.tolist(),
                       values=draw.random(len(chosen)).tolist()))
    return out


def test_gradient_and_curvature_are_the_derivatives_of_the_loss():
    block = solver._block(_instances(60, 8))
    coefs = np.random.default_rng(5).normal(size=(3, 9))
    gradient, curvature = solver.block_loss(block, coefs)[1:], solver.block_curvature(block, coefs)
    for k in range(coefs.size):
        step = np.zeros(coefs.size)
        step[k] = 1e-5
        up, down = (solver.block_loss(block, coefs + s * step.reshape(coefs.shape)) for s in (1, -1))
        assert np.isclose((up[0] - down[0]) / 2e-5, gradient[k], atol=1e-5)
        assert np.isclose((up[1 + k] - down[1 + k]) / 2e-5, curvature[k], atol=1e-5)


def test_a_block_without_any_term_has_only_intercepts():
    empty = solver._block([Row(label=0, weight=2.0, terms=[], values=[])])
    loss = solver.block_loss(empty, np.zeros((3, 4)))
    assert np.isclose(loss[0], 2 * np.log(3))
    assert np.allclose(loss[1:].reshape(3, 4)[:, :3], 0) and np.allclose(loss[1:].reshape(3, 4)[:, 3], [-4 / 3, 2 / 3, 2 / 3])


def test_a_block_holds_each_entry_once_in_few_bytes():
    """Every pass sends all blocks to Python, so their size sets its time."""
    instances = _instances(5000, 200)
    entries = sum(len(r.terms) for r in instances)
    assert len(pickle.dumps(solver._block(instances))) < 10 * entries + 25 * len(instances)


def test_passes_grow_slower_than_the_rows(spark, monkeypatch):
    """A hundred times the weight, as from a hundred times the rows, takes less than four times the passes."""
    passes = []
    minimise = solver.minimise

    def counting(objective, *args):
        def counted(at):
            passes[-1] += 1
            return objective(at)
        return minimise(counted, *args)

    monkeypatch.setattr(solver, "minimise", counting)
    rows = [(r.label, r.weight, r.terms, r.values) for r in _instances(2000, 200)]
    for times in (1, 100):
        passes.append(0)
        solver.fit(spark.createDataFrame([(a, b * times, c, d) for a, b, c, d in rows],
                                         "label int, weight double, terms array<int>, values array<double>").coalesce(1), 3, 200)
    assert passes[1] < 4 * passes[0], passes


def test_terms_that_occur_together_do_not_slow_the_fit(spark, monkeypatch):
    """Made-up phrases: each brings the same three terms, so that only their sum is known well, the better the more rows."""
    passes = []
    minimise = solver.minimise

    def counting(objective, *args):
        def counted(at):
            passes.append(1)
            return objective(at)
        return minimise(counted, *args)

    monkeypatch.setattr(solver, "minimise", counting)
    draw = np.random.default_rng(11)
    rows = []
    for _ in range(3000):
        phrases = np.unique((40 * draw.random(4) ** 2).astype(int))
        found = np.unique(np.concatenate([3 * phrases, 3 * phrases + 1, 3 * phrases + 2, draw.integers(0, 120, 2)]))
        label = int(phrases[0] % 3) if draw.random() < 0.7 else int(draw.integers(3))
        rows.append((label, 300.0, found.tolist(), (draw.uniform(0.5, 1.5, len(found)) / len(found) ** 0.5).tolist()))
    solver.fit(spark.createDataFrame(rows, "label int, weight double, terms array<int>, values array<double>").coalesce(1), 3, 120)
    assert len(passes) < 40, len(passes)


def test_joint_curvature_holds_that_of_each_term():
    block = solver._block(_instances(60, 8))
    coefs = np.random.default_rng(5).normal(size=(3, 9))
    single = solver.block_curvature(block, coefs).reshape(3, 9).mean(0)
    chosen = np.array([6, 0, 3, 8])
    joint = solver.block_joint_curvature(block, coefs, chosen)
    assert np.allclose(np.diag(joint), single[chosen]) and np.allclose(joint, joint.T)


def test_inverse_of_a_positive_definite_matrix():
    table = np.random.default_rng(7).normal(size=(30, 12))
    matrix = np.einsum("ij,ik->jk", table, table) + np.diag(np.arange(12.0))
    assert np.allclose(np.einsum("ij,jk->ik", solver._inverse(matrix), matrix), np.eye(12))
