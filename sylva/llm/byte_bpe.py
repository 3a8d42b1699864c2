"""Byte-level BPE for whole texts: encoding by tree concatenation, and decoding.

Texts are cut where no token can reach across, mostly at blanks, and each piece
is encoded once however often it occurs.  A long piece without such a place is
halved until its parts are short.  The parts are encoded in parallel and joined
in pairs: around each join a growing window is encoded again, until its outer
tokens agree with those already found on both sides.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from sylva.llm.common import read

LEAF_CHARS = 16_384
#: Tokens on each side of a join that are encoded again first, and how many of the outermost must agree.
WINDOW = 16
AGREEING = 4

#: Pieces that byte-level tokenizers encode apart: visible characters with the blank before them, cut
#: where punctuation follows letters and digits, and other blanks.
PIECES = re.compile(r" ?(?:[^\W_]++(?=[!-~])|\S+)|\s+(?!\S)|\s+")
#: Separators that tokenizers count as visible.
IRREGULAR = re.compile(r"[\x1c-\x1f]")
#: Encoded pieces that are kept between texts, and the longest of them.
CACHED_PIECES = 400_000
CACHED_CHARS = 100


class ByteBpe(NamedTuple):
    tokenizer: Tokenizer
    #: Bytes of each token id.
    tokens: list[bytes]
    #: Matches special tokens, which are found in a text before anything else.
    special: re.Pattern[str] | None


def _byte_of_letter() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    letters = _byte_of_letter()
    vocab = tokenizer.get_vocab(with_added_tokens=True)
    tokens = [b""] * (max(vocab.values(), default=-1) + 1)
    for token, i in vocab.items():
        known = all(c in letters for c in token)
        tokens[i] = bytes(letters[c] for c in token) if known else token.encode()
    special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    return ByteBpe(tokenizer, tokens, re.compile(f"({'|'.join(map(re.escape, special))})") if special else None)


def split_text(text: str, special: re.Pattern[str] | None, leaf_chars: int) -> list[list[str]]:
    """Leaves of each part of ``text``; parts lie between special tokens, which are parts of their own."""
    if len(text) <= leaf_chars:
        return [[text]]
    parts = special.split(text) if special else [text]
    return [[p[i : i + leaf_chars] for i in range(0, len(p), leaf_chars)] for p in parts if p]


def join(left: list[int], right: list[int], tokens: list[bytes], encode: Callable[[str], list[int]]) -> list[int]:
    """Ids of two neighbouring texts as if they had been encoded in one piece."""
    width = WINDOW
    while True:
        a, b = left[-width:], right[:width]
        try:
            middle = encode(b"".join([tokens[i] for i in a + b]).decode())
        except UnicodeDecodeError:  # the window starts or ends within a character
            middle = None
        if middle is not None:
            same_left = len(left) <= width or middle[:AGREEING] == a[:AGREEING]
            same_right = len(right) <= width or middle[-AGREEING:] == b[-AGREEING:]
            if same_left and same_right:
                return left[: max(0, len(left) - width)] + middle + right[width:]
        width *= 2


def encode_texts(texts: list[str], bpe: ByteBpe, leaf_chars: int = LEAF_CHARS) -> list[list[int]]:
    """Token ids of each text, the same as the tokenizer gives for it in one piece."""
    parts = [split_text(t, bpe.special, leaf_chars) for t in texts]
    leaves = [leaf for text in parts for part in text for leaf in part]
    encoded = iter(bpe.tokenizer.encode_batch_fast(leaves, add_special_tokens=False))
    encode = lambda text: bpe.tokenizer.encode(text, add_special_tokens=False).ids
    out = []
    for text in parts:
        ids: list[int] = []
        for part in text:
            level = [next(encoded).ids for _ in part]
            while len(level) > 1:
                pairs = zip(level[::2], level[1::2], strict=False)
                level = [join(a, b, bpe.tokens, encode) for a, b in pairs] + level[len(level) // 2 * 2 :]
            ids = ids + level[0] if ids else level[0]
        out.append(ids)
    return out


class PieceIds(dict[str, bytes]):
    """Ids of each piece of text as unsigned 32-bit numbers."""

    def __init__(self, bpe: ByteBpe) -> None:
        self.bpe = bpe

    def pieces(self, text: str) -> list[str]:
        special = self.bpe.special
        if special and special.search(text):  # found ones lie at odd places
            parts = special.split(text)
            return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self.pieces(part))]
        return [text] if IRREGULAR.search(text) else PIECES.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each whole text."""
        if len(self) > CACHED_PIECES:
            self.clear()
        pieces = [self.pieces(t) for t in texts]
        new = list(set().union(*pieces) - self.keys())
        long = [p for p in new if len(p) > CACHED_CHARS]
        short = [p for p in new if len(p) <= CACHED_CHARS]
        encoded = self.bpe.tokenizer.encode_batch_fast(short, add_special_tokens=False)
        self.update(zip(short, [array("I", x.ids).tobytes() for x in encoded], strict=True))
        self.update(zip(long, [array("I", x).tobytes() for x in encode_texts(long, self.bpe)], strict=True))
        ids = [b"".join(map(self.__getitem__, x)) for x in pieces]
        for piece in long:
            del self[piece]
        return ids


@lru_cache(maxsize=1)
def piece_ids(path: str) -> PieceIds:
    """The pieces that this process has encoded, shared by its tasks."""
    return PieceIds(load(path))


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc, ids``: each whole text's token ids as little-endian unsigned 32-bit numbers.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file, which every
    executor can read.  A NULL text is empty and has no ids; strings of special
    tokens in a text become those tokens.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = piece_ids(tokenizer)
        for batch in batches:
            for part in slices(batch):
                ids = known.encode([x or "" for x in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc", "ids"])

    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string"))
    return source.mapInArrow(rows, f"doc {source.schema[0].dataType.simpleString()}, ids binary")


def slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """``batch`` in short slices, so that few encodings are held at a time."""
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc, ids, text``: the text of each row's ids; bytes that aren't UTF-8 become U+FFFD."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load(tokenizer).tokens
        for batch in batches:
            texts = [
                b"".join([tokens[i] for i in np.frombuffer(x.as_buffer(), "<u4").tolist()]).decode("utf-8", "replace")
                for x in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc", "ids", "text"])

    kind = encoded.schema["doc"].dataType.simpleString()
    return encoded.select("doc", "ids").mapInArrow(rows, f"doc {kind}, ids binary, text string")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and decoded text."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = decode_documents(encode_documents(read(spark, data_dir, "documents"), path), path)
    return found.select(
        F.col("doc").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
