"""Remove passages that an earlier document already has, byte by byte.

A passage counts from ``MIN_BYTES`` equal bytes.  Every stretch of that length
is assigned an anchor, the least hash of the shorter strings in it, so equal
stretches meet under equal anchors.  Documents are dealt into blocks.  Long
anchors that two documents share tell which text goes on; short ones cut it
into runs and deal those into shards.  A suffix array of each shard, with its
permuted common prefixes, brings equal stretches together and shows which
document has them first.  A block sends each anchor and each run once, however
many of its documents have it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sylva.llm.common import read
from sylva.llm.suffix_array import permuted_prefixes, suffix_array

MIN_BYTES = 50
#: Length of the strings whose hashes are the anchors that must be shared, and that cut text into runs.
SHARED_BYTES = 32
RUN_BYTES = 16
#: Bytes of text in a block of documents, that the anchors of one shard stand for, and that one suffix array covers.
BLOCK_BYTES = 4 << 20
ANCHOR_SHARD_BYTES = 32 << 20
TEXT_SHARD_BYTES = 1 << 20
#: Stretches of a run that one document has first: the run's place in its block, then the stretches' place in the run.
OWNED = np.dtype([("start", "<u4"), ("length", "<u4"), ("first", "<u4"), ("count", "<u4"), ("owner", "<i8")])
NOWHERE = np.iinfo(np.int64).max
ODD = np.uint64(0x9E3779B97F4A7C15)


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` consecutive hashes."""
    span = 1
    while 2 * span <= width:
        hashes = np.minimum(hashes[:-span], hashes[span:])
        span *= 2
    rest = width - span
    return np.minimum(hashes[:-rest], hashes[rest:]) if rest else hashes


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all strings of ``size`` bytes, a multiple of 8."""
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    n = len(data) - size + 1
    mixed = words[:n].copy()
    for at in range(8, size, 8):
        mixed *= ODD
        mixed ^= mixed >> np.uint64(32)
        mixed ^= words[at : at + n]
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed


def shard_of(anchors: np.ndarray, n_shards: int) -> np.ndarray:
    return (((anchors * ODD) >> np.uint64(32)) % np.uint64(n_shards)).astype(np.int32)


def split_at(values: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """``values`` as bytes, cut into parts of the given sizes."""
    return [x.tobytes() for x in np.split(values, np.cumsum(sizes)[:-1])] if len(sizes) else []


class Block:
    """Texts of a block of documents in one array, in the order of the documents' ids."""

    def __init__(self, rows: pa.Table, min_bytes: int) -> None:
        rows = rows.sort_by([("doc", "ascending"), ("text", "ascending")])
        texts = rows["text"].to_pylist()
        self.docs = rows["doc"].to_numpy()
        self.raw = b"".join(texts)
        self.data = np.frombuffer(self.raw, np.uint8)
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.min_bytes = min_bytes

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of stretches with one anchor: first stretch, the one after the last, and the anchor."""
        n = len(self.data) - self.min_bytes + 1
        if n < 1:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
        least = window_minima(string_hashes(self.data, size), self.min_bytes - size + 1)
        long = self.sizes >= self.min_bytes
        change = np.zeros(n + 1, np.int8)
        change[(self.ends - self.sizes)[long]] = 1
        change[self.ends[long] - self.min_bytes + 1] = -1
        inside = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
        same = (least[1:] == least[:-1]) & inside[1:] & inside[:-1]
        starts = np.flatnonzero(inside & ~np.append(False, same))
        return starts, np.flatnonzero(inside & ~np.append(same, False)) + 1, least[starts]

    def docs_at(self, places: np.ndarray) -> np.ndarray:
        return self.docs[np.searchsorted(self.ends, places, side="right")]

    def texts_of(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        more = self.min_bytes - 1
        return [self.raw[a : b + more] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)]


def first_owners(texts: list[bytes], owners: np.ndarray, min_bytes: int) -> list[np.ndarray]:
    """For each stretch of each text, the least owner of a text that has it."""
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes + 1) - 1
    text = np.frombuffer(b"\0".join([*texts, b"", b""]), np.uint8).astype(np.uint16) + np.uint16(2)
    text[ends] = 1
    text[-1] = 0
    order = suffix_array(text)
    first = np.flatnonzero(permuted_prefixes(text, order)[order] < min_bytes)
    owner = np.repeat(owners, sizes + 1)
    owner[np.arange(min_bytes, len(owner) + min_bytes) > np.repeat(ends, sizes + 1)] = NOWHERE  # too near the end for a stretch
    owner = np.append(owner, NOWHERE)[order]
    least = np.minimum.reduceat(owner, first)
    owner[order] = np.repeat(least, np.diff(np.append(first, len(order))))
    return [owner[end - size : max(end - size, end - min_bytes + 1)] for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)]


def shared_anchors(blocks: DataFrame, n_shards: int, min_bytes: int) -> DataFrame:
    """``block, shard, anchors``: long anchors of each block that two or more documents have."""

    def gather(rows: pa.Table) -> pa.Table:
        """The block's anchors by shard, each once, or twice if several of its documents have it."""
        block = Block(rows, min_bytes)
        starts, _, anchors = block.runs(SHARED_BYTES)
        order = np.argsort(anchors, kind="stable")
        docs, anchors = block.docs_at(starts)[order], anchors[order]
        first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])[: len(anchors)])
        last = np.append(first[1:], len(anchors))[: len(first)] - 1
        found = np.concatenate([anchors[first], anchors[first[docs[first] != docs[last]]]])
        shards = shard_of(found, n_shards)
        order = np.argsort(shards, kind="stable")
        present, sizes = np.unique(shards, return_counts=True)
        own = pa.array(np.repeat(rows["block"][0].as_py(), len(present)), pa.int32())
        parts = split_at(found[order].astype("<u4"), sizes)
        return pa.table({"block": own, "shard": pa.array(present, pa.int32()), "anchors": pa.array(parts, pa.binary())})

    def match(rows: pa.Table) -> pa.Table:
        parts = rows["anchors"].to_pylist()
        anchors = np.frombuffer(b"".join(parts), "<u4")
        _, number, counts = np.unique(anchors, return_inverse=True, return_counts=True)
        shared = counts[number] > 1
        row = np.repeat(np.arange(len(parts)), [len(x) // 4 for x in parts])[shared]
        found = split_at(anchors[shared], np.bincount(row, minlength=len(parts)))
        return pa.table({"block": rows["block"], "shard": rows["shard"], "anchors": pa.array(found, pa.binary())})

    kind = "block int, shard int, anchors binary"
    return blocks.groupBy("block").applyInArrow(gather, kind).groupBy("shard").applyInArrow(match, kind)


def owned_stretches(blocks: DataFrame, shared: DataFrame, n_anchor_shards: int, n_shards: int, min_bytes: int) -> DataFrame:
    """``block, owned``: which document has the stretches of each block's shared runs first, as ``OWNED`` records."""

    def cut(rows: pa.Table, shared_rows: pa.Table) -> pa.Table:
        """Distinct runs that hold a shared anchor, by shard, with the first document of the block that has each."""
        block = Block(rows, min_bytes)
        known = [
            np.frombuffer(x, "<u4") + (np.uint64(shard) << np.uint64(32))
            for shard, x in zip(shared_rows["shard"].to_pylist(), shared_rows["anchors"].to_pylist(), strict=True)
        ]
        starts, stops, anchors = block.runs(SHARED_BYTES)
        keys = (anchors & np.uint64(0xFFFFFFFF)) + (shard_of(anchors, n_anchor_shards).astype(np.uint64) << np.uint64(32))
        wanted = np.isin(keys, np.concatenate([np.empty(0, np.uint64), *known]))
        starts, stops, (first, last, anchors) = starts[wanted], stops[wanted], block.runs(RUN_BYTES)
        holds = np.searchsorted(starts, last) > np.searchsorted(stops, first, side="right")
        first, last, anchors = first[holds], last[holds], anchors[holds]
        texts: dict[bytes, int] = {}
        for i, text in enumerate(block.texts_of(first, last)):
            texts.setdefault(text, i)
        distinct = np.fromiter(texts.values(), np.int64, len(texts))
        shards = shard_of(anchors[distinct], n_shards)
        order = np.argsort(shards, kind="stable")
        present, sizes = np.unique(shards, return_counts=True)
        chosen, names = distinct[order], list(texts)
        ends = np.cumsum(sizes)
        joined = [b"".join([names[i] for i in order[b - n : b].tolist()]) for b, n in zip(ends, sizes, strict=True)]
        return pa.table({
            "shard": pa.array(present, pa.int32()),
            "block": pa.array(np.repeat(rows["block"][0].as_py() if len(rows) else 0, len(present)), pa.int32()),
            "starts": pa.array(split_at(first[chosen].astype("<u4"), sizes), pa.binary()),
            "lengths": pa.array(split_at((last - first)[chosen].astype("<u4") + np.uint32(min_bytes - 1), sizes), pa.binary()),
            "docs": pa.array(split_at(block.docs_at(first[chosen]), sizes), pa.binary()),
            "texts": pa.array([pa.compress(x, "zstd", asbytes=True) for x in joined], pa.binary()),
        })

    def judge(rows: pa.Table) -> pa.Table:
        """First owners of all stretches of a shard, sent back to each block that has them."""
        starts, lengths, docs = (
            np.frombuffer(b"".join(rows[c].to_pylist()), k) for c, k in (("starts", "<u4"), ("lengths", "<u4"), ("docs", "<i8"))
        )
        of_row = [np.frombuffer(x, "<u4") for x in rows["lengths"].to_pylist()]
        joined = b"".join(
            pa.decompress(x, int(n.sum(dtype=np.int64)), "zstd", asbytes=True)
            for x, n in zip(rows["texts"].to_pylist(), of_row, strict=True)
        )
        stops = np.cumsum(lengths.astype(np.int64)).tolist()
        number: dict[bytes, int] = {}
        which = np.array([number.setdefault(joined[b - n : b], len(number)) for b, n in zip(stops, lengths.tolist(), strict=True)])
        least = np.full(len(number), NOWHERE)
        np.minimum.at(least, which, docs)
        stretches = first_owners(list(number), least, min_bytes)
        # Neighbouring stretches with the same owner become one record.
        counts = np.array([len(x) for x in stretches])
        begins, owner = np.cumsum(counts) - counts, np.concatenate(stretches)
        new = np.append(True, owner[1:] != owner[:-1])
        new[begins] = True
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(owner)))
        at = np.searchsorted(first, begins)
        per_text = np.diff(np.append(at, len(first)))
        sizes = per_text[which]
        run = np.repeat(np.arange(len(which)), sizes)
        part = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + at[which][run]
        out = np.empty(len(run), OWNED)
        out["start"], out["length"] = starts[run], lengths[run]
        out["first"], out["count"], out["owner"] = first[part] - begins[which][run], count[part], owner[first[part]]
        row = np.repeat(np.arange(len(of_row)), [len(x) for x in of_row])[run]
        return pa.table({"block": rows["block"], "owned": pa.array(split_at(out, np.bincount(row, minlength=len(of_row))), pa.binary())})

    runs = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        cut, "shard int, block int, starts binary, lengths binary, docs binary, texts binary"
    )
    return runs.groupBy("shard").applyInArrow(judge, "block int, owned binary")


def remove_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """``doc, n_bytes, n_removed, n_spans, kept`` of every document; ``kept`` are the bytes that stay.

    A byte goes if a string of ``min_bytes`` bytes (at least ``SHARED_BYTES``) that
    covers it also occurs in a document with a smaller id, judged on the texts as
    given.  Cuts may fall within a character, so ``kept`` is binary.  NULL texts
    are empty.  Rows without an id lose nothing and count for no other.  Rows that
    share an id count as one document and lose nothing to each other.
    """
    own = docs.select(
        F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )
    named = own.where("doc IS NOT NULL")
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_anchor_shards = total // ANCHOR_SHARD_BYTES + 1
    # The same rows, dealt into blocks once, serve every step.
    blocks = named.select(F.pmod(F.xxhash64("doc"), F.lit(total // BLOCK_BYTES + 1)).cast("int").alias("block"), "doc", "text")
    shared = shared_anchors(blocks, n_anchor_shards, min_bytes)
    owned = owned_stretches(blocks, shared, n_anchor_shards, total // TEXT_SHARD_BYTES + 1, min_bytes)

    def remove(rows: pa.Table, owned_rows: pa.Table) -> pa.Table:
        block = Block(rows, min_bytes)
        owned = np.frombuffer(b"".join(owned_rows["owned"].to_pylist()), OWNED)
        heads = np.flatnonzero(np.append(True, owned["start"][1:] != owned["start"][:-1])[: len(owned)])
        sizes = np.diff(np.append(heads, len(owned)))
        places = owned["start"][heads].astype(np.int64)
        number = {block.raw[a : a + n]: k for k, (a, n) in enumerate(zip(places.tolist(), owned["length"][heads].tolist(), strict=True))}
        # All places in the block where those runs stand.
        first, last, anchors = block.runs(RUN_BYTES)
        maybe = np.isin(anchors, anchors[np.searchsorted(first, places)])
        first, last = first[maybe], last[maybe]
        which = np.array([number.get(x, -1) for x in block.texts_of(first, last)], np.int64)
        first, which = first[which >= 0], which[which >= 0]
        sizes = sizes[which]
        run = np.repeat(np.arange(len(which)), sizes)
        part = owned[np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + heads[which][run]]
        late = part["owner"] < block.docs_at(first)[run]
        begin = first[run][late] + part["first"][late]
        n = len(block.data)
        change = np.bincount(begin, minlength=n + 1) - np.bincount(begin + part["count"][late] + (min_bytes - 1), minlength=n + 1)
        gone = np.cumsum(change[:n]) > 0
        opens = gone & ~np.append(False, gone[:-1])[:n]
        text_starts = (block.ends - block.sizes)[block.sizes > 0]
        opens[text_starts] = gone[text_starts]
        up_to = lambda flags: np.append(0, np.cumsum(flags))
        per_text = lambda flags: up_to(flags)[block.ends] - up_to(flags)[block.ends - block.sizes]
        n_removed, kept = per_text(gone), block.data[~gone]
        return pa.table({
            "doc": pa.array(block.docs, pa.int64()),
            "n_bytes": pa.array(block.sizes, pa.int64()),
            "n_removed": pa.array(n_removed, pa.int64()),
            "n_spans": pa.array(per_text(opens), pa.int64()),
            "kept": pa.array(split_at(kept, block.sizes - n_removed), pa.binary()),
        })

    nothing = F.lit(0).cast("long")
    nameless = own.where("doc IS NULL").select(
        "doc", F.octet_length("text").cast("long").alias("n_bytes"), nothing.alias("n_removed"), nothing.alias("n_spans"), F.col("text").alias("kept")
    )
    return (
        blocks.groupBy("block")
        .cogroup(owned.groupBy("block"))
        .applyInArrow(remove, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
        .unionByName(nameless)
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document, and the digest of what stays."""
    return remove_passages(read(spark, data_dir, "documents")).select(
        F.col("doc").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
