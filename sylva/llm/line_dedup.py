"""Remove lines that many documents repeat, keeping each in its first document.

Line hashes are range-partitioned and sorted by document and position, so
that one pass over a partition meets every line's first document before its
later copies.  The result is a compressed bitmap per document, not text.
Lines so frequent that one key would fill a partition are set apart: a
frequency sketch names at most ``HOT_KEYS`` of them, and their first documents
come from an aggregation that combines before it shuffles.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window as W, functions as F

from sylva.llm.common import BLANKS, read, stage

MIN_KEY_CHARS = 10
#: Most keys that the frequency sketch may set apart; bounds what is broadcast.
HOT_KEYS = 1000


def split_lines(text: Column) -> Column:
    """Lines of ``text``; NULL counts as one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """``line`` without blanks at its ends, and with A-Z lower-cased."""
    trimmed = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(trimmed) == F.length(trimmed)
    return F.when(ascii_only, F.lower(trimmed)).otherwise(
        F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    )


def hashed_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """One narrow row per long enough line: 128 hash bits, document, position."""
    return (
        docs.where(F.col(id_col).isNotNull())
        .select(
            F.col(id_col).alias("doc"),
            F.xxhash64(F.col(text_col)).alias("version"),
            F.posexplode(split_lines(F.col(text_col))).alias("pos", "line"),
        )
        .select("doc", "version", "pos", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        .select(
            F.xxhash64("key").alias("h1"),
            F.xxhash64(F.lit(1), "key").alias("h2"),
            "doc",
            "version",
            "pos",
        )
    )


def repeated_line_bitmaps(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_KEY_CHARS,
) -> DataFrame:
    """Bitmaps of the lines to drop: ``doc``, ``version``, ``n_dropped``, ``dropped``.

    ``dropped`` holds 64 lines per word, up to the last word with a set bit;
    documents that lose nothing have no row.  ``version`` is a hash of the
    text, which tells rows apart that share a document id.  Rows without an id
    lose nothing and don't count as documents.
    """
    lines = stage(hashed_lines(docs, id_col, text_col, min_chars), "line-hashes")
    sketch = lines.agg(
        F.expr(f"approx_top_k(h1, {HOT_KEYS}, {16 * HOT_KEYS})").alias("top"), F.count("*").alias("n")
    )
    hot = (
        sketch.select(F.explode("top").alias("x"), "n")
        .where(F.col("x.count") * HOT_KEYS >= F.col("n"))
        .select(F.col("x.item").alias("h1"))
    )
    hot_first = (
        lines.join(F.broadcast(hot), "h1", "left_semi").groupBy("h1", "h2").agg(F.min("doc").alias("first_doc"))
    )
    from_hot = lines.join(F.broadcast(hot_first), ["h1", "h2"]).select("doc", "version", "pos", "first_doc")

    in_order = W.partitionBy("h1", "h2").orderBy("doc", "pos")
    from_rest = (
        lines.join(F.broadcast(hot), "h1", "left_anti")
        .repartitionByRange("h1", "h2")
        .select("doc", "version", "pos", F.first("doc").over(in_order).alias("first_doc"))
    )
    words = (
        from_hot.unionByName(from_rest)
        .where(F.col("doc") > F.col("first_doc"))
        .groupBy("doc", "version", F.expr("pos div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, pos % 64))").alias("bits"))
    )
    return (
        words.groupBy("doc", "version")
        .agg(
            F.sum(F.bit_count("bits")).alias("n_dropped"),
            F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("set_words"),
        )
        .select("doc", "version", "n_dropped", _without_gaps(F.col("set_words")).alias("dropped"))
    )


def _without_gaps(set_words: Column) -> Column:
    """Words by position, from (position, word) pairs in order."""
    return F.flatten(
        F.transform(
            set_words,
            lambda x, i: F.concat(
                F.array_repeat(
                    F.lit(0).cast("long"),
                    (x["word"] - F.coalesce(F.get(set_words, i - 1)["word"], F.lit(-1)) - 1).cast("int"),
                ),
                F.array(x["bits"]),
            ),
        )
    )


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_KEY_CHARS,
) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_lines`` and ``n_dropped`` added.

    A line is dropped if an earlier document (by id) has the same key of at
    least ``min_chars`` characters.  The first document keeps all its copies.
    A NULL text is one empty line; a text that loses every line becomes empty.
    Columns of ``docs`` named like an added one are replaced.
    """
    maps = repeated_line_bitmaps(docs, id_col, text_col, min_chars).select(
        F.struct("doc", "version").alias("__of"),
        F.struct("n_dropped", "dropped").alias("__map"),
    )
    own = F.struct(F.col(id_col).alias("doc"), F.xxhash64(F.col(text_col)).alias("version"))
    lines = split_lines(F.col(text_col))
    joined = docs.withColumn("__own", own).join(
        maps.hint("shuffle_hash"), F.col("__own") == F.col("__of"), "left"
    )
    kept = F.filter(
        lines,
        lambda line, i: F.coalesce(
            F.expr("0L") == F.getbit(F.get(F.col("__map.dropped"), F.floor(i / 64).cast("int")), i % 64),
            F.lit(True),
        ),
    )
    return joined.withColumns(
        {
            "kept_text": F.when(F.col("__map").isNull(), F.coalesce(F.col(text_col), F.lit(""))).otherwise(
                F.array_join(kept, "\n")
            ),
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": F.coalesce(F.col("__map.n_dropped"), F.lit(0)).cast("long"),
        }
    ).drop("__own", "__of", "__map")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines, lines dropped and the digest of what stays."""
    return drop_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )
