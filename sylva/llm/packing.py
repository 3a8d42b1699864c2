"""Pack tokenized documents into training sequences of one length.

Documents are tokenized, ended by an end token and cut only if they are longer
than a sequence.  Each task then packs its pieces online by best fit: a piece
goes to the open sequence with the least space that holds it, found in a bitset
keyed by free space.  If too many sequences are open, the fullest closes first.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from sylva.llm.common import SLICE_ROWS, read, stage

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Also about how many sequences one task fills.
OPEN_SEQUENCES = 4096
#: Encoded words that are kept between texts.
CACHED_WORDS = 500_000

#: Runs of letters, and runs of other visible characters.  BPE never joins across them, but keeps endings such as 's together.
PIECES = re.compile(r"[^\W\d_]+|(?:[^\w\s]|[\d_])+")
#: Special tokens, separators that tokenizers count as visible, and letters whose lower case depends on others.
IRREGULAR = re.compile(r"<\||[\x1c-\x1fİΣ]")


class WordIds(dict[str, bytes]):
    """Ids of each word as little-endian unsigned 32-bit numbers, for a tokenizer that ignores case and blanks."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model

    def encode(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in encoded]

    def __missing__(self, word: str) -> bytes:
        """Encode a new word piece by piece; most share their pieces with others."""
        if word.isascii() and word.isalpha():  # nothing to normalize or cut
            ids = array("I", [x.id for x in self.model.tokenize(word)]).tobytes()
        elif "'" in word or len(pieces := PIECES.findall(word)) < 2:
            ids = self.encode([word])[0]
        else:
            ids = b"".join(map(self.__getitem__, pieces))
        self[word] = ids
        return ids

    def documents(self, texts: list[str]) -> list[bytes]:
        """Ids of each whole text; texts with irregular characters are encoded in one piece."""
        if len(self) > CACHED_WORDS:
            self.clear()
        words = [self.words(t) for t in texts]
        whole = iter(self.encode([t for t, x in zip(texts, words, strict=True) if x is None]))
        return [next(whole) if x is None else b"".join(map(self.__getitem__, x)) for x in words]

    @staticmethod
    def words(text: str) -> list[str] | None:
        if IRREGULAR.search(text) or not unicodedata.is_normalized("NFC", text):
            return None
        return text.lower().split()


@lru_cache(maxsize=1)
def load(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """``doc, piece, start, length, ids``: every document's ids and end token, cut at ``sequence_tokens``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end = load(tokenizer), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                found = [x + end for x in ids.documents([x or "" for x in part.column(1).to_pylist()])]
                cuts = [(i, k) for i, x in enumerate(found) for k in range(0, len(x), 4 * sequence_tokens)]
                own = [found[i][k : k + 4 * sequence_tokens] for i, k in cuts]
                starts = np.array([k // 4 for _, k in cuts], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array([i for i, _ in cuts], pa.int64())),
                        pa.array((starts // sequence_tokens).astype(np.int32)),
                        pa.array(starts),
                        pa.array([len(x) // 4 for x in own], pa.int64()),
                        pa.array(own, pa.binary()),
                    ],
                    ["doc", "piece", "start", "length", "ids"],
                )

    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string"))
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(rows, f"doc {kind}, piece int, start long, length long, ids binary")


def best_fit(lengths: list[int], capacity: int, most_open: int) -> tuple[list[int], list[int], int]:
    """Sequence and offset of each piece in turn, and the number of sequences."""
    spaces = 0  # bit n is set if an open sequence has n free tokens
    by_space: dict[int, list[int]] = defaultdict(list)
    used = n_open = 0
    sequences, offsets = [], []

    def take(space: int) -> int:
        nonlocal spaces, n_open
        sequence = by_space[space].pop()
        if not by_space[space]:
            spaces ^= 1 << space
        n_open -= 1
        return sequence

    for length in lengths:
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = take(space)
        else:
            if n_open >= most_open:
                take((spaces & -spaces).bit_length() - 1)
            space, sequence = capacity, used
            used += 1
        sequences.append(sequence)
        offsets.append(capacity - space)
        if left := space - length:
            by_space[left].append(sequence)
            spaces |= 1 << left
            n_open += 1
    return sequences, offsets, used


def pack_pieces(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed without gaps.

    Tasks get the longest pieces first.  Every piece is placed, repeated ones
    too.  No piece may be longer than ``sequence_tokens``.
    """
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    tasks = tokens // (sequence_tokens * open_sequences) + 1
    names = [*pieces.columns, "sequence_id", "offset"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        sequences, offsets, _ = best_fit(table["length"].to_pylist(), sequence_tokens, open_sequences)
        first = TaskContext.get().partitionId() << 40
        found = [pa.array(np.array(sequences) + first), pa.array(offsets, pa.int64())]
        yield from pa.table([*table.columns, *found], names=names).to_batches(max_chunksize=10_000)

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return (
        pieces.repartition(tasks, "doc", "piece")
        .sortWithinPartitions(F.desc("length"), "doc", "piece")
        .mapInArrow(rows, f"{kinds}, sequence_id long, offset long")
    )


def pack_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Where each piece of every document lies: ``doc, piece, start, length, ids_crc32, sequence_id, offset``.

    A NULL or empty text is its end token alone.  Repeated rows are packed
    each.  ``tokenizer`` is the path of a tokenizer file that ignores case.
    """
    pieces = token_pieces(docs, tokenizer, id_col, text_col).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(stage(pieces, "token-pieces"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Sequence and place of every piece of every document."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read(spark, data_dir, "documents"), path).withColumnRenamed("doc", "doc_id")
