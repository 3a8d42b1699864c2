"""Find benchmark items in training texts by shared word windows, and remove them.

The windows of all benchmark items form a set of hashes that every task gets
whole.  Tasks hash each window of each text, look it up in the set, and compare
the words of every hit.  A benchmark too large for one broadcast of fixed size is
dealt into several, and the texts are scanned once for each.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from sylva.llm.common import SLICE_ROWS, plain_words, read, stage

WINDOW_WORDS = 10
#: Benchmark text in one broadcast, and words of a very long item that are handled together.
BROADCAST_BYTES = 16 << 20
PIECE_WORDS = 100_000
#: Documents with a larger share of their words in benchmark items are dropped whole.
MAX_HIT_PERCENT = 50

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
#: A hash is the sum of each byte's random value times a power of an odd base, modulo 2**64.
VALUES = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64)
BASES = [0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xBF58476D1CE4E5B9]
ADDED = {
    "n_words": "long",
    "n_hit": "long",
    "items": "array<string>",
    "spans": "array<struct<start:int,end:int>>",
    "hits": "binary",
}


@lru_cache(maxsize=4)
def powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class Words:
    """The words of several texts in a row, each followed by one blank."""

    def __init__(self, texts: list[list[bytes]], base: int) -> None:
        counts = [len(x) for x in texts]
        self.data = b" ".join([*chain.from_iterable(texts), b""])
        data = np.frombuffer(self.data, np.uint8)
        #: The text of each word, the first word of each text, and where each word starts and the last one ends.
        self.of = np.repeat(np.arange(len(texts)), counts)
        self.first = np.cumsum([0, *counts])
        self.starts = np.append(0, np.flatnonzero(data == 0x20) + 1)
        size = 1 << len(data).bit_length()
        self.sums = np.append(np.uint64(0), np.cumsum(VALUES[data] * powers(base, size)[: len(data)]))
        self.inverse = powers(pow(base, -1, 1 << 64), size)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all windows of ``length`` words that lie within one text."""
        first = np.arange(max(0, len(self.of) - length + 1))
        first = first[self.of[first] == self.of[first + length - 1]]
        low, high = self.starts[first], self.starts[first + length]
        return first, (self.sums[high] - self.sums[low]) * self.inverse[low]


class Windows(NamedTuple):
    """A set of word windows, in order of their hashes; a window of several items is there once for each."""

    base: int
    lengths: list[int]
    #: Whether any hash starts with the bits of the slot's number.
    slots: np.ndarray
    hashes: np.ndarray
    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    names: np.ndarray

    def text(self, k: int) -> bytes:
        return self.data[self.starts[k] : self.ends[k]]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the ``hashes`` that are in the set."""
        found = np.flatnonzero(self.slots[hashes >> np.uint64(65 - len(self.slots).bit_length())])
        at = np.searchsorted(self.hashes, hashes[found])
        at[at == len(self.hashes)] = 0
        return found[self.hashes[at] == hashes[found]] if len(self.hashes) else found[:0]


def collect_windows(items: list[tuple[str | None, str]], length: int, bases: list[int] = BASES) -> Windows:
    """All windows of ``length`` words of the items; a shorter item is one window."""
    words = Words([plain_words(text) for _, text in items], bases[0])
    counts = np.diff(words.first)
    parts = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    lengths = sorted({min(length, n) for n in counts.tolist() if n})
    for n in lengths:
        first, found = words.windows(n)
        own = np.minimum(counts[words.of[first]], length) == n
        parts.append((first[own], found[own], first[own] + n))
    first, hashes, stop = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(hashes, kind="stable")
    first, hashes, stop = first[order], hashes[order], stop[order]
    bits = max(10, len(hashes).bit_length() + 3)
    slots = np.zeros(1 << bits, bool)
    slots[hashes >> np.uint64(64 - bits)] = True
    names = np.array([name for name, _ in items], object)
    found = Windows(bases[0], lengths, slots, hashes, words.data, words.starts[first], words.starts[stop], words.of[first], names)
    if all(found.text(k) == found.text(k + 1) for k in np.flatnonzero(hashes[1:] == hashes[:-1]).tolist()):
        return found
    return collect_windows(items, length, bases[1:])  # different windows had one hash


def find_windows(texts: list[list[bytes]], windows: Windows) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Text number, first word, length and item numbers of every benchmark window in the texts."""
    words = Words(texts, windows.base)
    for length in windows.lengths:
        first, hashes = words.windows(length)
        found = windows.find(hashes)
        low = np.searchsorted(windows.hashes, hashes[found])
        high = np.searchsorted(windows.hashes, hashes[found], side="right")
        for i, a, b in zip(first[found].tolist(), low.tolist(), high.tolist(), strict=True):
            if words.data[words.starts[i] : words.starts[i + length]] == windows.text(a):
                of = int(words.of[i])
                yield of, i - int(words.first[of]), length, windows.items[a:b]


def benchmark_pieces(benchmark: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """``item, piece``: the items' words; very long items come in pieces that hold every window between them."""
    lower = F.translate(F.col(text_col).cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - length, F.lit(0)), F.lit(PIECE_WORDS))
    piece = lambda i: F.array_join(F.slice("words", i + 1, PIECE_WORDS + length - 1), " ")
    return (
        benchmark.select(F.col(id_col).cast("string").alias("item"), words.alias("words"))
        .where(F.size("words") > 0)
        .select("item", F.explode(F.transform(starts, piece)).alias("piece"))
        .distinct()
    )


def describe(text: str | None, n_words: int, hits: np.ndarray | None) -> tuple:
    """Words, hit words and the stretches of hit words (in code points) of a text, and its packed hits."""
    if hits is None:
        return n_words, 0, [], None
    places = [m.span() for m in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(hits, prepend=0, append=0)).tolist()
    spans = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(edges[::2], edges[1::2], strict=True)]
    return n_words, int(hits.sum()), spans, np.packbits(hits).tobytes()


def scan(docs: DataFrame, at_text: int, windows: Broadcast) -> DataFrame:
    """``docs``, which end in the ``ADDED`` columns, with the finds of ``windows`` added to those columns."""
    n_own = len(docs.columns) - len(ADDED)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Windows = windows.value
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                texts = part.column(at_text).to_pylist()
                words = [plain_words(x) for x in texts]
                items = [set(x or []) for x in part.column(n_own + 2).to_pylist()]
                hits: list[np.ndarray | None] = [
                    None if x is None else np.unpackbits(np.frombuffer(x, np.uint8), count=len(w)).astype(np.int8)
                    for x, w in zip(part.column(n_own + 4).to_pylist(), words, strict=True)
                ]
                held: dict[int, list[np.ndarray]] = defaultdict(list)
                for of, first, length, found in find_windows(words, known):
                    if hits[of] is None:
                        hits[of] = np.zeros(len(words[of]), np.int8)
                    hits[of][first : first + length] = 1
                    held[of].append(found)
                for of, found in held.items():
                    items[of].update(x for x in known.names[np.unique(np.concatenate(found))] if x is not None)
                n_words, n_hit, spans, packed = zip(*map(describe, texts, map(len, words), hits), strict=True)
                columns = [n_words, n_hit, [sorted(x) for x in items], spans, packed]
                kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.binary()]
                added = [pa.array(x, k) for x, k in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:n_own], *added], docs_names)

    docs_names = docs.columns
    return docs.mapInArrow(rows, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema))


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` and ``spans``.

    Words are runs of letters, digits and non-ASCII characters, whatever their
    case.  A word is hit if it lies in a run of ``window_words`` words that a
    benchmark item also has; items of fewer words must occur whole.  ``items``
    are the ids of the items found, as sorted strings, each once; items without
    an id hit words but aren't named.  ``spans`` are the stretches of hit words
    in code points.  NULL and empty texts have no words, and items without words
    are found nowhere.  Repeated rows are searched each.  Columns of ``docs``
    named like an added one are replaced.
    """
    spark = docs.sparkSession
    own = [c for c in docs.columns if c not in ADDED or c == text_col]
    source = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(own)])
    source = source.withColumn(f"c{own.index(text_col)}", F.col(f"c{own.index(text_col)}").cast("string"))
    found = source.select("*", *[F.lit(None).cast(kind).alias(c) for c, kind in ADDED.items()])
    pieces = stage(benchmark_pieces(benchmark, item_col, item_text_col, window_words), "benchmark-pieces")
    total = pieces.agg(F.sum(F.octet_length("piece"))).first()[0] or 0
    n_parts = total // broadcast_bytes + 1
    for part in range(n_parts):
        if part:
            found = stage(found, "benchmark-hits")  # so that no task holds two sets of windows
        items = pieces.where(F.pmod(F.xxhash64("item", "piece"), F.lit(n_parts)) == part).collect()
        windows = collect_windows([(r["item"], r["piece"]) for r in items], window_words)
        found = scan(found, own.index(text_col), spark.sparkContext.broadcast(windows))
    return found.drop("hits").toDF(*own, *list(ADDED)[:-1])


def remove_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", max_hit_percent: int = MAX_HIT_PERCENT, **search
) -> DataFrame:
    """``docs`` without benchmark text.

    Documents with over ``max_hit_percent`` percent of their words hit go, others
    lose only the stretches of hit words.  ``search`` is passed on to
    ``find_benchmark_items``.  Documents without hits, NULL texts included, stay as they are.
    """
    own = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    text = f"c{docs.columns.index(text_col)}"
    found = find_benchmark_items(own, benchmark, text, **search)
    end = lambda i: F.coalesce(F.get("spans", i - 1)["end"], F.lit(0))
    start = lambda i: F.coalesce(F.get("spans", i)["start"], F.length(text))
    kept = F.transform(F.sequence(F.lit(0), F.size("spans")), lambda i: F.substring(F.col(text), end(i) + 1, start(i) - end(i)))
    cut = F.when(F.col("n_hit") > 0, F.array_join(kept, "")).otherwise(F.col(text))
    few = F.col("n_hit") * 100 <= F.col("n_words") * max_hit_percent
    return found.where(few).withColumn(text, cut).select(own.columns).toDF(*docs.columns)


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document are benchmark text, and of which items."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_items(docs, read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
