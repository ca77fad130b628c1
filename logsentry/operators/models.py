"""NumPy models fitted per window: an isolation forest and a small autoencoder.

Both are seeded and sort their input before fitting, so reruns give identical scores.
They run inside ``groupBy(window).applyInPandas``; Spark partitions the windows.
Training sets may be overlapping views of one array, so only the rows of a draw or batch are copied.
"""

from __future__ import annotations

import math

import numpy as np


def _c(n: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + 0.5772156649015329) - 2.0 * (n - 1.0) / n


def _forest_path_lengths(forest, X: np.ndarray, max_depth: int) -> np.ndarray:
    feat, thr, size = forest
    n_trees = feat.shape[0]
    m = len(X)
    tree = np.repeat(np.arange(n_trees), m)
    pt = np.tile(np.arange(m), n_trees)
    node = np.zeros(n_trees * m, dtype=np.int64)
    depth = np.zeros(n_trees * m)
    for _ in range(max_depth + 1):
        f = feat[tree, node]
        internal = f >= 0
        if not internal.any():
            break
        go_left = X[pt, np.where(internal, f, 0)] < thr[tree, node]
        nxt = np.where(go_left, 2 * node + 1, 2 * node + 2)
        node = np.where(internal, nxt, node)
        depth = depth + internal
    c = np.vectorize(_c, otypes=[float])(size[tree, node])
    return (depth + c).reshape(n_trees, m).mean(axis=0)


def _draws(key: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Numbers in [0, 1) that depend on nothing but the row's key and the column."""
    x = key[:, None] + (columns.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53


def isolation_forest_batch(trains: list[np.ndarray], tests: list[np.ndarray], n_trees: int = 200,
                           sample: int = 256, seed: int = 42, keys: list[int] | None = None) -> list[np.ndarray]:
    """Negated decision values (larger = more isolated) of isolation forests (Liu, Ting, Zhou 2008).

    One forest is grown for each (train, test) pair.  Its draws depend on ``seed`` and the pair's
    key only, so that a pair's scores are the same whichever others are grown beside it.
    """
    rngs = [np.random.default_rng([seed, key]) for key in keys or range(len(trains))]
    # A feature constant over every training set is never split on: leave it out.
    varying = np.flatnonzero(np.max([t.max(axis=0) for t in trains], axis=0) - np.min([t.min(axis=0) for t in trains], axis=0)
                             > 0) if trains else np.arange(0)
    if len(varying) == 0:
        return [np.zeros(len(t)) for t in tests]
    tests = [t[:, varying] for t in tests]
    nf = len(varying)
    psis = [min(sample, len(t)) for t in trains]
    max_depth = int(math.ceil(math.log2(max(max(psis), 2))))
    depth_cap = np.repeat([int(math.ceil(math.log2(max(p, 2)))) for p in psis], n_trees)
    parts, tree_ids = [], []
    for b, (tr, psi) in enumerate(zip(trains, psis)):
        for t in range(n_trees):
            idx = rngs[b].choice(len(tr), psi, replace=False)
            parts.append(tr[idx][:, varying])
            tree_ids.append(np.full(psi, b * n_trees + t))
    rows = np.vstack(parts) if parts else np.zeros((0, nf))
    rows_t = np.ascontiguousarray(rows.T)
    tree = np.concatenate(tree_ids)
    total_trees = len(trains) * n_trees
    draw_keys = np.concatenate([rng.integers(0, 2 ** 63, n_trees, dtype=np.uint64) for rng in rngs])
    width = 2 ** (max_depth + 1)
    feat = np.full((total_trees, width), -1, dtype=np.int64)
    thr = np.zeros((total_trees, width))
    size = np.zeros((total_trees, width), dtype=np.int64)
    node = np.zeros(len(rows), dtype=np.int64)
    active = np.ones(len(rows), dtype=bool)
    for depth in range(max_depth + 1):
        act_idx = np.flatnonzero(active)
        if len(act_idx) == 0:
            break
        key = tree[act_idx] * width + node[act_idx]
        order = np.argsort(key, kind="stable")
        act_idx, k = act_idx[order], key[order]
        starts = np.flatnonzero(np.r_[True, k[1:] != k[:-1]])
        counts = np.diff(np.r_[starts, len(k)])
        gt, gn = k[starts] // width, k[starts] % width
        size[gt, gn] = counts
        vals_t = rows_t[:, act_idx]
        lo = np.minimum.reduceat(vals_t, starts, axis=1).T
        hi = np.maximum.reduceat(vals_t, starts, axis=1).T
        splittable = (hi > lo) & (counts[:, None] > 1) & (depth < depth_cap[gt])[:, None]
        draw = _draws(draw_keys[gt] ^ (gn.astype(np.uint64) << np.uint64(40)), np.append(varying, -1))
        pick = np.where(splittable, draw[:, :-1], -1.0)
        f = np.argmax(pick, axis=1)
        can = splittable.any(axis=1)
        ar = np.arange(len(f))
        t = lo[ar, f] + draw[:, -1] * (hi[ar, f] - lo[ar, f])
        feat[gt[can], gn[can]] = f[can]
        thr[gt[can], gn[can]] = t[can]
        grp = np.repeat(ar, counts)
        moving = can[grp]
        go_left = vals_t[f[grp], np.arange(len(act_idx))] < t[grp]
        child = np.where(go_left, 2 * node[act_idx] + 1, 2 * node[act_idx] + 2)
        node[act_idx] = np.where(moving, child, node[act_idx])
        active[act_idx] = moving
    out = []
    for b, (te, psi) in enumerate(zip(tests, psis)):
        sl = slice(b * n_trees, (b + 1) * n_trees)
        mean_path = _forest_path_lengths((feat[sl], thr[sl], size[sl]), te, max_depth)
        out.append(np.power(2.0, -mean_path / max(_c(psi), 1e-12)) - 0.5)
    return out


def autoencoder_batch(trains: list[np.ndarray], tests: list[np.ndarray], hidden=(16, 8, 16),
                      max_iter: int = 500, seed: int = 42, batch: int = 200, lr: float = 1e-3,
                      alpha: float = 1e-4, keys: list[int] | None = None) -> list[np.ndarray]:
    """Mean squared reconstruction errors of networks trained (Adam, ReLU) to reproduce their input.

    The networks of all (train, test) pairs are trained side by side as one tensor model.  What each
    draws at random depends on ``seed`` and the pair's key only.

    All weights and biases live in one flat buffer (the layer arrays are views into it), so the
    Adam update is a handful of vector operations per step whatever the number of layers.
    """
    rngs = [np.random.default_rng([seed, key]) for key in keys or range(len(trains))]
    B = len(trains)
    nf = trains[0].shape[1]
    sizes = [nf, *hidden, nf]
    L = len(sizes) - 1
    shapes = [(B, sizes[i], sizes[i + 1]) for i in range(L)] + [(B, 1, sizes[i + 1]) for i in range(L)]
    counts = [int(np.prod(sh)) for sh in shapes]
    theta = np.empty(sum(counts), dtype=np.float32)
    grad = np.zeros_like(theta)
    views, gviews, off = [], [], 0
    for sh, c in zip(shapes, counts):
        views.append(theta[off:off + c].reshape(sh))
        gviews.append(grad[off:off + c].reshape(sh))
        off += c
    W, b, gW, gb = views[:L], views[L:], gviews[:L], gviews[L:]
    for i in range(L):
        bound = math.sqrt(6.0 / (sizes[i] + sizes[i + 1]))
        for j, rng in enumerate(rngs):
            W[i][j] = rng.uniform(-bound, bound, W[i][j].shape)
            b[i][j] = rng.uniform(-bound, bound, b[i][j].shape)
    m = np.zeros_like(theta)
    v = np.zeros_like(theta)
    b1, b2, eps = 0.9, 0.999, 1e-8
    ns = np.array([len(t) for t in trains])
    bs = int(min(batch, ns.max()))
    eff = np.minimum(ns, batch)
    mask = (np.arange(bs)[None, :] < eff[:, None]).astype(np.float32)[:, :, None]
    X = np.zeros((B, bs, nf), dtype=np.float32)
    scale = eff[:, None, None].astype(np.float32)

    def forward(X):
        acts = [X]
        for i in range(L):
            z = acts[-1] @ W[i] + b[i]
            acts.append(np.maximum(z, 0.0) if i < L - 1 else z)
        return acts

    # Mini-batches walk a shuffled order of each training set.  The batch that ends a pass is filled
    # up from the next order, and there are enough steps to use every row once at least.
    perms = [rng.permutation(n) for rng, n in zip(rngs, ns)]
    pos = np.zeros(B, dtype=int)
    idx = np.zeros((B, bs), dtype=int)
    for step in range(1, max(max_iter, int(np.max(-(-ns // eff)))) + 1):
        for j in range(B):
            e = eff[j]
            rest = perms[j][pos[j]:pos[j] + e]
            idx[j, :len(rest)] = rest
            pos[j] += e
            if len(rest) < e:
                perms[j] = rngs[j].permutation(ns[j])
                pos[j] = e - len(rest)
                idx[j, len(rest):e] = perms[j][:pos[j]]
            X[j] = trains[j][idx[j]]
        acts = forward(X)
        delta = (acts[-1] - X) * mask / scale
        for i in range(L - 1, -1, -1):
            np.matmul(np.transpose(acts[i], (0, 2, 1)), delta, out=gW[i])
            gW[i] += alpha * W[i] / scale
            gb[i][...] = delta.sum(axis=1, keepdims=True)
            if i > 0:
                delta = (delta @ np.transpose(W[i], (0, 2, 1))) * (acts[i] > 0)
        m *= b1
        m += (1 - b1) * grad
        v *= b2
        v += (1 - b2) * grad * grad
        theta -= lr * (m / (1 - b1 ** step)) / (np.sqrt(v / (1 - b2 ** step)) + eps)
    out = []
    for i, te in enumerate(tests):
        x = te[None].astype(np.float32)
        for li in range(L):
            z = x @ W[li][i:i + 1] + b[li][i:i + 1]
            x = np.maximum(z, 0.0) if li < L - 1 else z
        out.append(np.mean((x[0].astype(float) - te) ** 2, axis=1))
    return out
