"""Leading eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of the matrix less a shift tells eigenvalues above the shift from
those below: half of the factor plus the identity projects on the upper invariant
subspace.  Both parts are split again until each holds one component.  The polar
factor comes from dynamically weighted Halley steps (QDWH), which need no more than
about six steps however close an eigenvalue lies to the shift.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray | None:
    """Orthogonal polar factor of a symmetric matrix, or None if the matrix is singular to working precision."""
    x = a / np.linalg.norm(a)
    try:
        low = 1 / np.linalg.norm(np.linalg.inv(x))
    except np.linalg.LinAlgError:
        return None
    if not low > 8 * EPS:
        return None
    eye = np.eye(len(a))
    for _ in range(30):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        weight = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        if c > 100:  # far from orthogonal: the stable form by QR
            q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, eye]))
            new = b / c * x + (weight - b / c) / np.sqrt(c) * q[: len(a)] @ q[len(a) :].T
        else:
            new = b / c * x + (weight - b / c) * np.linalg.solve(eye + c * x.T @ x, x.T).T
        new = (new + new.T) / 2
        moved = np.linalg.norm(new - x)
        x = new
        low = min(1.0, low * (weight + b * square) / (1 + c * square))
        if moved < np.cbrt(EPS) and 1 - low < 10 * EPS:
            break
    return x


def _split(a: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift, or None for a multiple of the identity."""
    size = len(a)
    centre = np.trace(a) / size
    if np.linalg.norm(a - centre * np.eye(size)) <= 4 * size * EPS * scale:
        return None
    spread = np.linalg.norm(a - centre * np.eye(size))
    random = np.random.default_rng(size)
    best = None
    shift = float(np.median(np.diag(a)))
    for _ in range(12):
        factor = polar_factor(a - shift * np.eye(size))
        if factor is not None:
            above = round((np.trace(factor) + size) / 2)
            if 0 < above < size:
                projector = (factor + np.eye(size)) / 2
                q, _ = np.linalg.qr(projector @ random.standard_normal((size, size)))
                q, _ = np.linalg.qr(np.hstack([projector @ q[:, :above], q[:, above:] - projector @ q[:, above:]]))
                upper, lower = q[:, :above], q[:, above:]
                error = np.linalg.norm(lower.T @ a @ upper)
                if best is None or error < best[0]:
                    best = error, upper, lower
                if error <= 16 * size * EPS * scale:
                    break
        shift = centre + spread / size * random.uniform(-0.5, 0.5)  # an eigenvalue lay too close to the shift
    return None if best is None else best[1:]


def leading_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns; at most count of them."""
    scale = np.linalg.norm(a)

    def parts(basis: np.ndarray, wanted: int) -> list[np.ndarray]:
        own = basis.T @ a @ basis
        own = (own + own.T) / 2
        halves = _split(own, scale) if len(own) > 1 else None
        if halves is None:
            return list(basis.T[:wanted])
        found = parts(basis @ halves[0], wanted)
        return found + parts(basis @ halves[1], wanted - len(found)) if len(found) < wanted else found

    vectors = np.array(parts(np.eye(len(a)), count)).T if len(a) and count else np.zeros((len(a), 0))
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
