"""Grow the part of a tree that lies below one node, from that node's rows alone.

All nodes of a level are split at once.  ``mass`` stands for a node's weight
times its impurity; the best split leaves the least mass in its two children.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa

# Up to this many categories, every way to part them is tried; beyond, they are
# ordered by impurity and cut once.
ALL_SUBSETS_UP_TO = 5


def over_classes(values: np.ndarray) -> np.ndarray:
    """The sum along the last axis, which is short: numpy adds whole columns faster than many short rows."""
    while values.shape[-1] > 1 and values.shape[-1] % 2 == 0:
        values = values[..., ::2] + values[..., 1::2]
    return values.sum(axis=-1)


class Mass:
    """Weight times impurity of class counts, for counts up to ``rows``."""

    def __init__(self, impurity: str, rows: int):
        n = np.arange(rows + 1, dtype=np.float64)
        self.gini = impurity == "gini"
        self.terms = n * n if self.gini else n * np.log2(np.maximum(n, 1))

    def __call__(self, counts: np.ndarray, total: np.ndarray | None = None) -> np.ndarray:
        total = over_classes(counts) if total is None else total
        parts = over_classes(self.terms[counts])
        return total - parts / np.maximum(total, 1) if self.gini else self.terms[total] - parts


def binned(values: np.ndarray, max_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Each value's bin, and the thresholds between the bins; bins are equally filled if values are many."""
    distinct, code, times = np.unique(values, return_inverse=True, return_counts=True)
    if len(distinct) > max_bins:
        bin_of = (np.cumsum(times) - times) * max_bins // len(values)
        bin_of = np.unique(bin_of, return_inverse=True)[1]
        code = bin_of[code]
        last = np.flatnonzero(np.diff(bin_of))
    else:
        last = np.arange(len(distinct) - 1)
    return code.astype(np.int32), (distinct[last] + distinct[last + 1]) / 2


def best_cuts(node, code, label, nodes: int, bins: int, classes: int, mass: Mass) -> tuple[np.ndarray, np.ndarray]:
    """Per node the least mass left by a cut after some bin, and that bin; infinite if no cut parts the rows."""
    key = (node.astype(np.int64) * bins + code) * classes + label
    if nodes * bins <= len(key):
        place = np.arange(nodes * bins)
        counts = np.bincount(key, minlength=nodes * bins * classes).reshape(-1, classes)
    else:
        keys, times = np.unique(key, return_counts=True)
        place, row = np.unique(keys // classes, return_inverse=True)
        counts = np.zeros((len(place), classes), np.int64)
        counts[row, keys % classes] = times
    owner = place // bins
    start = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    length = np.diff(np.r_[start, len(owner)])
    left = counts.cumsum(axis=0)
    left -= np.repeat(left[start] - counts[start], length, axis=0)
    right = np.repeat(left[start + length - 1], length, axis=0) - left
    left_size, right_size = over_classes(left), over_classes(right)
    rest = mass(left, left_size) + mass(right, right_size)
    rest[(left_size == 0) | (right_size == 0)] = np.inf
    least = np.minimum.reduceat(rest, start)
    hits = np.flatnonzero(rest == np.repeat(least, length))
    out, cut = np.full(nodes, np.inf), np.zeros(nodes, np.int64)
    out[owner[start]] = least
    cut[owner[start]] = place[hits[np.searchsorted(hits, start)]] % bins
    return out, cut


def category_cuts(node, code, label, nodes: int, arity: int, classes: int, mass: Mass) -> tuple[np.ndarray, np.ndarray]:
    """Per node the least mass left by parting the categories, and which of them go left."""
    if arity <= ALL_SUBSETS_UP_TO:
        out, goes_left = np.full(nodes, np.inf), np.zeros((nodes, arity), bool)
        for rest in itertools.islice(itertools.product([False, True], repeat=arity - 1), 2 ** (arity - 1) - 1):
            chosen = np.array([True, *rest])
            found, _ = best_cuts(node, 1 - chosen[code], label, nodes, 2, classes, mass)
            better = found < out
            out[better], goes_left[better] = found[better], chosen
        return out, goes_left
    key = (node.astype(np.int64) * arity + code) * classes + label
    counts = np.bincount(key, minlength=nodes * arity * classes).reshape(nodes, arity, classes)
    size = counts.sum(axis=2)
    impurity = np.where(size > 0, mass(counts) / np.maximum(size, 1), np.inf)
    rank = impurity.argsort(axis=1, kind="stable").argsort(axis=1)
    out, cut = best_cuts(node, rank[node, code], label, nodes, arity, classes, mass)
    return out, (rank <= cut[:, None]) & (size > 0)


def grow_subtree(
    features: np.ndarray,
    label: np.ndarray,
    arity: dict[int, int],
    classes: int,
    impurity: str,
    max_depth: int,
    max_bins: int,
    min_gain: float,
    features_per_node: int,
    seed: list[int],
) -> dict[str, list]:
    """The nodes below and including the root, parents before their children.

    ``features`` has a row per feature; those in ``arity`` hold category numbers.
    Two leaves of one parent that predict the same label are merged into it.
    """
    rng, mass = np.random.default_rng(seed), Mass(impurity, len(label))
    slots = len(features)
    thresholds: dict[int, np.ndarray] = {}
    codes = np.empty(features.shape, np.int32)
    for f in range(slots):
        if f in arity:
            codes[f] = features[f]
        else:
            codes[f], thresholds[f] = binned(features[f], max_bins)
    useful = [f for f in range(slots) if f in arity or len(thresholds[f])]
    node, nodes, first = np.zeros(len(label), np.int64), 1, 0
    levels = []
    for depth in range(max_depth + 1):
        counts = np.bincount(node * classes + label, minlength=nodes * classes).reshape(nodes, classes)
        before, size = mass(counts), counts.sum(axis=1)
        least, slot, cut = np.full(nodes, np.inf), np.full(nodes, -1), np.zeros(nodes, np.int64)
        goes_left = np.zeros((nodes, max(arity.values(), default=1)), bool)
        if depth < max_depth:
            drawn = rng.random((nodes, slots)).argsort(axis=1).argsort(axis=1) < features_per_node
            drawn[counts.max(axis=1) == size] = False
            for f in useful:
                rows = slice(None) if drawn[:, f].all() else np.flatnonzero(drawn[node, f])
                n, c, y = node[rows], codes[f][rows], label[rows]
                if not len(n):
                    continue
                if f in arity:
                    rest, sides = category_cuts(n, c, y, nodes, arity[f], classes, mass)
                    better = rest < least
                    goes_left[better, : arity[f]] = sides[better]
                else:
                    rest, at = best_cuts(n, c, y, nodes, len(thresholds[f]) + 1, classes, mass)
                    better = rest < least
                    cut[better] = at[better]
                least[better], slot[better] = rest[better], f
        gain = (before - least) / size
        parted = (gain > 1e-12) & (gain >= min_gain)
        slot[~parted] = -1
        child = np.where(parted, first + nodes + 2 * (np.cumsum(parted) - 1), -1)
        levels.append((counts, before / size, np.where(parted, gain, -1.0), slot, cut, child, goes_left))
        if not parted.any():
            break
        stay = parted[node]
        node, label, codes = node[stay], label[stay], codes[:, stay]
        used = slot[node]
        code = codes[used, np.arange(len(node))]
        categorical = np.isin(used, list(arity))
        left = code <= cut[node]
        left[categorical] = goes_left[node[categorical], code[categorical]]
        first, nodes, node = first + nodes, 2 * int(parted.sum()), child[node] - (first + nodes) + ~left
    return _as_nodes(levels, thresholds, arity)


def _as_nodes(levels: list[tuple], thresholds: dict[int, np.ndarray], arity: dict[int, int]) -> dict[str, list]:
    counts, impurity, gain, slot, cut, child = (np.concatenate(part) for part in zip(*(level[:-1] for level in levels)))
    prediction = counts.argmax(axis=1)
    keep = np.ones(len(child), bool)
    end = len(child)
    for level in reversed(levels):
        begin = end - len(level[0])
        parents = begin + np.flatnonzero(child[begin:end] >= 0)
        a = child[parents]
        same = (child[a] < 0) & (child[a + 1] < 0) & (prediction[a] == prediction[a + 1])
        keep[a[same]] = keep[a[same] + 1] = False
        child[parents[same]], slot[parents[same]], gain[parents[same]] = -1, -1, -1.0
        end = begin
    number = np.cumsum(keep) - 1
    goes_left = itertools.chain.from_iterable(level[-1] for level in levels)
    splits = []
    for f, at, sides, kept in zip(slot.tolist(), cut.tolist(), goes_left, keep.tolist()):
        if kept:
            splits.append([] if f < 0 else np.flatnonzero(sides).tolist() if f in arity else [thresholds[f][at]])
    inner = child[keep] >= 0
    return {
        "id": number[keep],
        "prediction": prediction[keep].astype(np.float64),
        "impurity": impurity[keep],
        "impurityStats": list(counts[keep].astype(np.float64)),
        "rawCount": counts[keep].sum(axis=1),
        "gain": gain[keep],
        "leftChild": np.where(inner, number[child[keep]], -1),
        "rightChild": np.where(inner, number[child[keep]] + 1, -1),
        "featureIndex": slot[keep],
        "leftCategoriesOrThreshold": splits,
        "numCategories": np.array([arity.get(f, -1) for f in slot[keep].tolist()]),
        "depth": np.repeat(np.arange(len(levels)), [len(level[0]) for level in levels])[keep],
    }


def ends(left, right, gain, prediction, depth, max_depth: int, min_gain: float, open_leaves: bool = False) -> np.ndarray:
    """Nodes at which a tree ends if it is cut short at ``max_depth`` and at splits below ``min_gain``.

    As in growing, two leaves of one parent that predict the same are merged into
    it.  With ``open_leaves`` the tree goes on below its leaves.
    """
    end = np.where(left < 0, not open_leaves, gain < min_gain) | (depth >= max_depth)
    while True:
        inner = np.flatnonzero(~end & (left >= 0))
        a, b = left[inner], right[inner]
        same = end[a] & end[b] & (prediction[a] == prediction[b])
        if not same.any():
            return end
        end[inner[same]] = True


def ended_at(nodes: pa.Table, features: np.ndarray, cuts: list[tuple[int, float]]) -> np.ndarray:
    """The node at which each row ends up, for each (depth, gain) at which a grown subtree is cut short."""
    nodes = nodes.sort_by("id")
    left, right, slot, gain, prediction, depth, arity = (
        nodes[c].to_numpy()
        for c in ("leftChild", "rightChild", "featureIndex", "gain", "prediction", "depth", "numCategories")
    )
    stops = np.array([ends(left, right, gain, prediction, depth, d, g) for d, g in cuts])
    split = nodes["leftCategoriesOrThreshold"].combine_chunks()
    values, size = split.flatten().to_numpy(), split.value_lengths().to_numpy()
    owner = np.repeat(np.arange(len(left)), size)
    numeric = arity[owner] < 0
    threshold = np.zeros(len(left))
    threshold[owner[numeric]] = values[numeric]
    goes_left = np.zeros((len(left), 1 + max(0, arity.max())), bool)
    goes_left[owner[~numeric], values[~numeric].astype(int)] = True
    # A category not seen in training has the next number, and goes where most categories go, as in Spark's trees.
    parted = np.flatnonzero(arity >= 0)
    goes_left[parted, arity[parted]] = size[parted] > arity[parted] // 2

    rows = np.arange(features.shape[1])
    at, found = np.zeros(len(rows), int), np.full((len(cuts), len(rows)), -1)
    while True:
        found = np.where((found < 0) & stops[:, at], at, found)
        rows = np.flatnonzero((found < 0).any(axis=0))
        if not len(rows):
            return found
        node = at[rows]
        value, categorical = features[slot[node], rows], arity[node] >= 0
        is_left = value <= threshold[node]
        is_left[categorical] = goes_left[node[categorical], value[categorical].astype(int)]
        at[rows] = np.where(is_left, left[node], right[node])
