"""NumPy kernels that score a batch of users against a block of catalogue items.

Scores are dot products in double rounded half away from zero to 6 decimals.  They come from a matrix product, whose
last bits depend on the shape of the block.  The few that lie next to a rounding boundary are computed again pair by
pair, always in the same order, so a pair has the same score whatever block or batch it is in.
"""

from __future__ import annotations

import numpy as np

_USER_CHUNK = 64


def round6(x: np.ndarray) -> np.ndarray:
    y = x * 1e6
    return np.sign(y) * np.floor(np.abs(y) + 0.5) / 1e6


def pair_scores(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Rounded scores of users ``u`` [B, D] against items ``v`` [X, D] -> [B, X]."""
    scores = u @ v.T
    size = np.abs(scores) * 1e6
    whole = np.floor(size)
    near, item = np.nonzero(np.abs(size - whole - 0.5) < 1e-4 + 1e-13 * size)
    out = np.copysign(np.floor(size + 0.5), scores) / 1e6 + 0.0
    out[near, item] = row_scores(u[near], v[item])
    return out


def row_scores(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Rounded score of each user row with its own item row: [B, D] x [B, D] -> [B]."""
    return round6((u[:, None, :] * v[:, None, :]).sum(axis=-1)[:, 0])


def stack(vectors, dim: int) -> np.ndarray:
    if len(vectors) == 0:
        return np.zeros((0, dim), dtype=np.float64)
    return np.stack([np.asarray(x, dtype=np.float64) for x in vectors])


def count_better(
    uvec: np.ndarray,
    target_ids: np.ndarray,
    target_scores: np.ndarray,
    seen: list,
    item_ids: np.ndarray,
    ivec: np.ndarray,
) -> np.ndarray:
    """For each user, the number of block items not in ``seen`` that beat the target:
    a higher score, or an equal score and a lower item id.  ``item_ids`` must be sorted."""
    out = np.zeros(len(uvec), dtype=np.int64)
    if len(item_ids) == 0:
        return out
    for s in range(0, len(uvec), _USER_CHUNK):
        e = min(s + _USER_CHUNK, len(uvec))
        sc = pair_scores(uvec[s:e], ivec)
        ts = target_scores[s:e][:, None]
        tid = target_ids[s:e][:, None]
        better = (sc > ts) | ((sc == ts) & (item_ids[None, :] < tid))
        better &= item_ids[None, :] != tid
        counts = better.sum(axis=1)
        for r in range(e - s):
            hist = seen[s + r]
            if hist is None or len(hist) == 0:
                continue
            h = np.unique(np.asarray(hist, dtype=np.int64))
            present = np.intersect1d(h, item_ids, assume_unique=True)
            if len(present):
                counts[r] -= int(better[r, np.searchsorted(item_ids, present)].sum())
        out[s:e] = counts
    return out


def top_k(
    uvec: np.ndarray, ks: np.ndarray, exclude: list | None, item_ids: np.ndarray, ivec: np.ndarray, score_fn=None
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per user, the best ``k`` items by (score desc, item id asc), skipping ``exclude``.

    Exact at the boundary: all items above the k-th score are taken, then the
    tied items in id order.  ``item_ids`` must be sorted ascending.  ``score_fn``
    (users [B, .], items [X, .]) -> [B, X] replaces the dot product; its scores are
    rounded the same way.
    """
    score = pair_scores if score_fn is None else (lambda u, v: round6(score_fn(u, v)))
    results: list[tuple[np.ndarray, np.ndarray]] = []
    n_items = len(item_ids)
    for s in range(0, uvec.shape[0], _USER_CHUNK):
        e = min(s + _USER_CHUNK, uvec.shape[0])
        sc = score(uvec[s:e], ivec) if n_items else np.zeros((e - s, 0))
        for r in range(e - s):
            row = sc[r]
            valid = np.ones(n_items, dtype=bool)
            if exclude is not None:
                ex = exclude[s + r]
                if ex is not None and len(ex):
                    present = np.intersect1d(np.unique(np.asarray(ex, dtype=np.int64)), item_ids, assume_unique=True)
                    valid[np.searchsorted(item_ids, present)] = False
            cand = np.nonzero(valid)[0]
            k = int(min(int(ks[s + r]), len(cand)))
            if k <= 0:
                results.append((np.zeros(0, dtype=np.int64), np.zeros(0)))
                continue
            vals = row[cand]
            if k < len(cand):
                thr = np.partition(vals, len(vals) - k)[len(vals) - k]
                above = cand[vals > thr]
                tied = cand[vals == thr][: k - len(above)]
                pick = np.concatenate([above, tied])
            else:
                pick = cand
            order = np.lexsort((item_ids[pick], -row[pick]))
            pick = pick[order]
            results.append((item_ids[pick], row[pick]))
    return results
