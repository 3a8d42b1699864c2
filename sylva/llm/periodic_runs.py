"""Find stretches of words that repeat with a fixed period, such as looped phrases.

Suffixes of a text that begin with the same words form classes, which grow as
fewer words need to agree.  Uniting neighbours of the suffix array by decreasing
common prefix builds them like Kruskal's algorithm does trees.  Each class keeps
its places in order.  When two places become neighbours in their class, and lie no
farther apart than their common prefix is long, the words between them repeat.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sylva.llm.common import map_texts

MIN_RUN_WORDS = 12


class Run(NamedTuple):
    start: int
    length: int
    period: int


def has_repeats(words: np.ndarray, length: int) -> bool:
    """Whether some ``length`` words in a row occur twice, by hash; rarely true for none."""
    if len(words) <= length:
        return False
    mixed = words.astype(np.uint64) + np.uint64(1)
    total = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        total = (total ^ mixed[i : len(total) + i]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    total.sort()
    return bool((total[1:] == total[:-1]).any())


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by ranks of strings that double in length."""
    ranks, step, n = words.astype(np.int64) + 1, 1, len(words)
    while True:
        keys = ranks * (n + 2)
        keys[:-step] += ranks[step:]
        order = np.argsort(keys, kind="stable")
        ranks[order] = np.cumsum(np.append(1, keys[order[1:]] != keys[order[:-1]]))
        step *= 2
        if ranks[order[-1]] == n or step >= n:
            return order


def common_prefixes(words: list[int], order: list[int]) -> list[int]:
    """Words that each suffix shares with the one before it in ``order``, found in text order."""
    n = len(words)
    place = [0] * n
    for k, i in enumerate(order):
        place[i] = k
    shared, out = 0, [0] * n
    for i in range(n):
        k = place[i]
        if not k:
            shared = 0
            continue
        j = order[k - 1]
        most = n - max(i, j)
        while shared < most and words[i + shared] == words[j + shared]:
            shared += 1
        out[k] = shared
        shared = max(0, shared - 1)
    return out


def unite(large: list[int], small: list[int]) -> None:
    """Add the places in ``small`` to ``large``, both in order."""
    if 16 * len(small) > len(large):
        large += small
        large.sort()  # two ascending parts merge in one pass
    else:
        for i in small:
            insort(large, i)


def find_runs(text: list[bytes], min_words: int = MIN_RUN_WORDS) -> list[Run]:
    """Stretches of at least ``min_words`` words, and two periods, that can't be extended, by start and period."""
    least = (min_words + 1) // 2  # a stretch's first and second period on share at least half of it
    number: dict[bytes, int] = {}
    words = [number.setdefault(w, len(number)) for w in text]
    numbers = np.array(words, np.int64)
    if not has_repeats(numbers, least):
        return []
    order = suffix_order(numbers).tolist()
    shared = np.array(common_prefixes(words, order))
    links = np.flatnonzero(shared >= max(1, least))
    links = links[np.argsort(-shared[links], kind="stable")]
    # Every place knows its class; the smaller of two classes joins the larger.
    classes: dict[int, list[int]] = {}
    runs = []
    for k, common in zip(links.tolist(), shared[links].tolist(), strict=True):
        small, large = sorted([classes.setdefault(i, [i]) for i in (order[k - 1], order[k])], key=len)
        unite(large, small)
        for i in small:
            at = bisect_left(large, i)
            for a, b in ((at - 1, at), (at, at + 1)):
                if a < 0 or b == len(large) or classes[large[a + b - at]] is not large:
                    continue
                first, second = large[a], large[b]
                if second - first <= common and common + second - first >= min_words:
                    if not first or words[first - 1] != words[second - 1]:
                        runs.append(Run(first, common + second - first, second - first))
        for i in small:
            classes[i] = large
    return sorted(runs, key=lambda x: (x.start, x.period))


def collapse(text: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that stay when of every run only the first period does."""
    kept, at = [], 0
    for start, end in sorted((r.start + r.period, r.start + r.length) for r in runs):
        kept += text[at:start]
        at = max(at, end)
    return kept + text[at:]


def find_periodic_runs(docs: DataFrame, text_col: str = "text", min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """``docs`` without the texts, but with ``runs`` and ``collapsed``.

    Words lie between ASCII blanks and count from 0.  A run is a stretch of
    ``min_words`` words or more in which words one period apart are equal, which
    holds the period twice, and which no neighbouring word continues; the period
    is the least one.  Runs are in order of start and period, and may overlap.
    ``collapsed`` holds the words outside of runs and the first period of each,
    unless another run drops them, joined by one blank.  NULL and empty texts have
    no run and an empty ``collapsed``.  Columns of ``docs`` named like an added one
    are replaced.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def describe() -> Callable[[list[str | None]], list[pa.Array]]:
        def columns(texts: list[str | None]) -> list[pa.Array]:
            words = [(x or "").encode().split() for x in texts]
            runs = [find_runs(x, min_words) for x in words]
            left = [b" ".join(collapse(x, own)).decode() for x, own in zip(words, runs, strict=True)]
            return [pa.array([[x._asdict() for x in own] for own in runs], pa.list_(run)), pa.array(left, pa.string())]

        return columns

    added = {"runs": "array<struct<start:long,length:long,period:long>>", "collapsed": "string"}
    return map_texts(docs, text_col, describe, added, keep_text=False)
