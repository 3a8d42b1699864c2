"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage's result to the session's shared folder, so a lost executor costs
no more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from sylva.llm.common import read, stage
from sylva.llm.language_id import UNDETERMINED, held_out, identify_languages
from sylva.llm.line_dedup import drop_repeated_lines
from sylva.llm.packing import pack_documents
from sylva.llm.pii import mask_personal_data
from sylva.llm.simhash import near_duplicates

#: Least share of a text's letters that its main language must hold and that must fit it.
MIN_LANGUAGE_SHARE = 0.3


def with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with ``text`` as the text, and its length brought up to date."""
    out = docs.withColumn("text", F.col(text))
    if "n_chars" in columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(columns)


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a known language: neither without letters, nor mostly foreign, nor a medley in which none leads."""
    # Plain names keep columns apart that are called like those that the operator adds.
    own = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    found = identify_languages(
        docs.toDF(*own.values()), ~held_out(F.col(own["doc_id"])), own["doc_id"], own["text"], own["lang"]
    )
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SHARE)
    return found.where(known).select(*[F.col(c).alias(name) for name, c in own.items()])


def drop_known_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one has."""
    return with_text(drop_repeated_lines(docs), "kept_text", docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each near-duplicate group.

    Rows that share an id stay or go together; rows without an id stay.
    """
    first = near_duplicates(docs).where("doc = component").select(F.col("doc").alias("doc_id")).distinct()
    return docs.join(first, "doc_id", "left_semi").unionByName(docs.where("doc_id IS NULL"))


def mask_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by the name of its kind."""
    return with_text(mask_personal_data(docs), "text", docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_languages),
    ("lines", drop_known_lines),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
