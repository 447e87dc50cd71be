"""Class-balanced L2 logistic regression, one small fit per task group.

Each task (one symbol, or one symbol and fold) has at most a few thousand
rows, so its fit runs inside one ``applyInPandas`` group: Spark spreads the
tasks over the cluster and every fit sees exactly its own rows.  The
objective is strictly convex, so Newton's method reaches the unique optimum
in a few steps.
"""

from __future__ import annotations

import numpy as np

MIN_TRAIN_ROWS = 50


def balanced_weights(y: np.ndarray) -> np.ndarray:
    """w = n / (2 * rows of that class)."""
    n = len(y)
    pos = float(y.sum())
    neg = n - pos
    return np.where(y == 1, n / (2.0 * pos), n / (2.0 * neg))


def fit_logistic(x: np.ndarray, y: np.ndarray, w: np.ndarray, c: float,
                 tol: float = 1e-10, max_iter: int = 100,
                 start: np.ndarray | None = None) -> tuple[np.ndarray, float]:
    """Minimise sum(w * logloss) + |beta|^2 / (2c); the intercept is not
    penalised.  Returns (beta, intercept).  ``start`` warm-starts the search
    (the optimum does not depend on it)."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    reg = np.full(d + 1, 1.0 / c)
    reg[-1] = 0.0
    beta = np.zeros(d + 1) if start is None else np.array(start, dtype=float)

    def objective(b):
        s = xa @ b
        return float(np.sum(w * (np.logaddexp(0.0, s) - y * s)) + 0.5 * np.sum(reg * b * b))

    # With fewer rows than features the Newton system is solved through an
    # n x n system (Woodbury identity, intercept by block elimination); the
    # row Gram matrix is formed once per fit.
    gram = x @ x.T if n < d else None
    f = objective(beta)
    for _ in range(max_iter):
        s = xa @ beta
        p = 1.0 / (1.0 + np.exp(-s))
        grad = xa.T @ (w * (p - y)) + reg * beta
        if np.max(np.abs(grad)) < tol * max(1.0, np.sum(w)):
            break
        h = w * p * (1.0 - p)
        step = _dual_step(x, gram, h, grad, c) if gram is not None else None
        if step is None:
            hess = (xa.T * h) @ xa + np.diag(reg)
            step = np.linalg.solve(hess, grad)
        t, slope = 1.0, float(grad @ step)
        while True:
            cand = beta - t * step
            fc = objective(cand)
            if fc <= f - 1e-4 * t * slope or t < 1e-12:
                break
            t *= 0.5
        beta, f = cand, fc
    return beta[:-1], float(beta[-1])


def _dual_step(x: np.ndarray, gram: np.ndarray, h: np.ndarray, grad: np.ndarray,
               c: float) -> np.ndarray | None:
    """Newton step H^-1 grad for H = [[X'DX + I/c, X'h], [h'X, sum h]] using
    only n x n solves: (X'DX + I/c)^-1 v = c v - c^2 X' D^1/2 S^-1 D^1/2 X v
    with S = I + c D^1/2 X X' D^1/2, then the intercept by its Schur
    complement.  None when that complement is not positive (fall back)."""
    n, d = x.shape
    sq = np.sqrt(h)
    smat = np.eye(n) + c * (sq[:, None] * gram * sq[None, :])
    g, g0 = grad[:d], grad[d]
    b = x.T @ h
    rhs = np.column_stack([g, b])
    z = np.linalg.solve(smat, sq[:, None] * (x @ rhs))
    m_inv = c * rhs - (c * c) * (x.T @ (sq[:, None] * z))
    mg, mb = m_inv[:, 0], m_inv[:, 1]
    schur = float(np.sum(h) - b @ mb)
    if not np.isfinite(schur) or schur <= 1e-12 * max(1.0, float(np.sum(h))):
        return None
    s0 = (g0 - float(b @ mg)) / schur
    return np.concatenate([mg - mb * s0, [s0]])


def fit_dual(gram: np.ndarray, y: np.ndarray, w: np.ndarray, c: float | list[float],
             tol: float = 1e-8, max_iter: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """The optimum of :func:`fit_logistic` from the products of the rows, X X'.

    Returns (a, intercept) with beta = X'a; for a list of ``c`` a column and an intercept
    each, whose Newton steps are taken side by side."""
    size, y, w = np.atleast_1d(np.asarray(c, dtype=float)), y[:, None], w[:, None]
    a, b, q, s = np.zeros((len(y), len(size))), np.zeros(len(size)), 0.0, np.zeros((len(y), len(size)))

    def objective(a, b, s):
        return (w * (np.logaddexp(0.0, s) - y * s)).sum(axis=0) + (a * (s - b)).sum(axis=0) / (2.0 * size)

    value = objective(a, b, s)
    for _ in range(max_iter):
        p = 1.0 / (1.0 + np.exp(-s))
        root = np.maximum(np.sqrt(w * p * (1.0 - p)), 1e-8)
        right = np.hstack([root * s - w * (p - y) / root, root])
        v, q = np.hsplit(solve_scaled(gram, np.hstack([root, root]), np.tile(size, 2), right, np.hstack([a / root, q + 0.0 * root])), 2)
        to = (root * v).sum(axis=0) / (root * q).sum(axis=0)
        step, up = root * (v - to * q) - a, to - b
        move, t = gram @ step + up, np.ones(len(size))
        while True:
            new = objective(a + t * step, b + t * up, s + t * move)
            worse = new > value + 1e-12 * np.abs(value)
            if not worse.any() or t.min() < 1e-9:
                break
            t = np.where(worse, t / 2, t)
        a, b, s, value = a + t * step, b + t * up, s + t * move, new
        if not np.max(np.abs(move)) >= tol:  # also where features are NaN
            break
    return a.reshape(len(y), *np.shape(c)), b.reshape(np.shape(c))


def solve_scaled(gram: np.ndarray, root: np.ndarray, c: np.ndarray, right: np.ndarray, x: np.ndarray,
                 tol: float = 1e-10) -> np.ndarray:
    """Solve (R gram R + I / c) x = right by conjugate gradients from ``x``, for each column
    of ``right`` with its own c and diagonal R, a column of ``root``.

    Rows that resemble each other leave few large eigenvalues, so this takes a few products
    with ``gram`` where an inverse takes as many as there are rows."""
    tiny = np.finfo(float).tiny
    rest = right - root * (gram @ (root * x)) - x / c
    way, size = rest, (rest * rest).sum(axis=0)
    enough = tol * tol * (right * right).sum(axis=0)
    for _ in range(2 * len(gram)):
        if not np.any(size > enough):
            break
        ahead = root * (gram @ (root * way)) + way / c
        step = size / np.maximum((way * ahead).sum(axis=0), tiny)
        x, rest = x + step * way, rest - step * ahead
        before, size = size, (rest * rest).sum(axis=0)
        way = rest + size / np.maximum(before, tiny) * way
    return x
