"""Tokenizing, packing, vector search and the pipeline, against the tokenizer library and brute force."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sylva.llm import byte_bpe, packing, vector_search

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = ["the", " ", "  ", "\n", "'s", "don't", "é", "漢字", "🙂", "12", "<|endoftext|>", "<|end", "!", "Σ", "İ", "\x1c", "½", "_a", "Und", "aaaa", "|", " | ", "||"]


def texts():
    draw = random.Random(2)
    return ["", "a" * 3000, " " * 900 + "x", *["".join(draw.choices(PARTS, k=draw.randint(1, 80))) for _ in range(600)]]


def test_joined_encodings_equal_whole_ones():
    bpe = byte_bpe.load(os.path.join(FOLDER, "byte_bpe_50k.json"))
    whole = [bpe.tokenizer.encode(t, add_special_tokens=False).ids for t in texts()]
    for leaf_chars in (7, 61, 16_384):
        assert byte_bpe.encode_texts(texts(), bpe, leaf_chars) == whole


def test_cached_pieces_encode_like_whole_texts():
    bpe = byte_bpe.load(os.path.join(FOLDER, "byte_bpe_50k.json"))
    draw = random.Random(3)
    odd = [chr(c) for c in range(0x3100) if c < 0x250 or chr(c).isspace()]
    more = ["".join(draw.choices(odd + [" "] * 200, k=60)) for _ in range(3000)]
    whole = [bpe.tokenizer.encode(t, add_special_tokens=False).ids for t in texts() + more]
    assert [np.frombuffer(x, "<u4").tolist() for x in byte_bpe.PieceIds(bpe).encode(texts() + more)] == whole


def test_decoded_text_is_the_text(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([None, *texts()])], "doc_id long, text string")
    found = {r["doc"]: r["text"] for r in byte_bpe.decode_documents(byte_bpe.encode_documents(docs, path), path).collect()}
    assert [found[i] for i in range(len(found))] == ["", *texts()]


def test_cached_words_encode_like_whole_texts():
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = [np.frombuffer(x, "<u4").tolist() for x in packing.load(path).documents(texts())]
    assert ids == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts()]


def test_best_fit_takes_the_tightest_space():
    assert packing.best_fit([6, 7, 3, 4], 10, 8) == ([0, 1, 1, 0], [0, 0, 7, 6], 2)
    # With one sequence open, the fullest closes before another opens.
    assert packing.best_fit([6, 7, 3, 4], 10, 1) == ([0, 1, 1, 2], [0, 0, 7, 0], 3)


def test_sequences_have_no_gaps(spark):
    docs = spark.createDataFrame([(i, "word " * (i * 37 % 5000)) for i in range(200)] + [(900, None)], "doc_id long, text string")
    rows = packing.pack_documents(docs, os.path.join(FOLDER, "word_bpe_49k.json")).collect()
    total = sum(i * 37 % 5000 + 1 for i in range(200)) + 1
    assert sum(r["length"] for r in rows) == total
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048 and len(ends) <= 1.05 * total / 2048 + 1


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(0)
    vectors = draw.integers(-3, 4, (300, 6)) / 7
    vectors[100:180] = vectors[5]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [1.0, None]), (302, [float("nan")] * 6), (350, [float("inf")] * 6)]
    found = vector_search.exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found.collect()}
    whole = np.floor(256 * vectors).astype(int)
    for q in range(0, 300, 50):
        scores = sorted((-int(whole[i] @ whole[q]), i) for i in range(300) if i != q)[:5]
        assert [got.pop((q, k)) for k in range(1, 6)] == [(i, -s) for s, i in scores]
    assert not got


def test_search_with_large_components(spark):
    vectors = {0: [1.0, 1.0], 1: [70_000.5, 0.0], 2: [90_000.25, 3.0], 3: [-1e12, 5.0], 4: [2.0**40, -(2.0**40)], 5: [2.0**40, -(2.0**40) + 1]}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors.items()}
    dot = lambda a, b: sum(x * y for x, y in zip(whole[a], whole[b], strict=True))
    found = vector_search.exact_top_k(table, F.col("vec_id") == 0, k=5).collect()
    wanted = sorted((-dot(0, i), i) for i in range(1, 6))
    assert [(-r["score"], r["vec_id"]) for r in sorted(found, key=lambda r: r["rank"])] == wanted
    with pytest.raises(Exception, match="too large|OverflowError"):
        vector_search.exact_top_k(table, F.col("vec_id") == 4, k=5).collect()


def test_search_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LEAST_ROWS", 16)
    monkeypatch.setattr(vector_search, "MOST_ROWS", 40)
    test_search_equals_brute_force(spark)


def test_pipeline_stages_keep_the_columns(spark):
    clean = ["the cat and the dog of the house went to the river", "a bird in the tree was singing to the sun all day long"]
    rows = [(i, f"{clean[i % 2]} {i} {' '.join(clean[::-1])}", "en", "s", 1) for i in range(4)]
    rows += [(10, "99 !!", None, None, None), (11, None, None, None, None), (12, "write to bob@mail.example.com about the boat in the harbour", "en", None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    columns, seen = docs.schema.names, []
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(apply(spark, docs, "").collect(), docs.schema)
        assert docs.columns == columns
        seen.append({r["doc_id"]: r["text"] for r in docs.collect()})
    assert not {10, 11} & set(seen[0]) and 12 in seen[3] and "<email>" in seen[3][12]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r["doc"] for r in packed.collect()} == set(seen[3])
