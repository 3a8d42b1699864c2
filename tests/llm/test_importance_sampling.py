"""The weighted draw against a plain version, on made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from sylva.llm import importance_sampling as sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, most_words):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, most_words + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(x.encode()) % 10_000 for x in runs]


def plain_draw(docs, target, most_words):
    own = [(i, *features(t, most_words)) for i, t in docs]
    s, t = Counter(b for x in own for b in x[2]), Counter(b for x in target for b in features(x, most_words)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = {}
    for i, n, found in own:
        weight = sum(map(gain, found))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n]
    able = sorted((i for i in rows if rows[i][3] >= 20), key=lambda i: (-rows[i][2], i))
    ranks = {i: k for k, i in enumerate(able[: 10 * len(able) // 100], 1)}
    return {i: (*r[:3], ranks.get(i)) for i, r in rows.items()}


def made_up():
    draw = random.Random(3)
    words = ["Sea", "sea", "boat", "Größe", "漢字", "7", "tide", "net", "law", "court", "judge", "act"]
    docs = [(i, "; ".join(draw.choices(words[: draw.choice([8, 12])], k=draw.choice([0, 5, 19, 20, 21, 80])))) for i in range(700)]
    return [*docs, (800, None), (801, ""), (802, "...")], ["the sea and the boat", "Tide, net; sea!", None]


@pytest.mark.parametrize("most_words", [1, 3])
def test_draw_equals_the_plain_version(spark, most_words):
    docs, target = made_up()
    found = sampling.draw_like_target(
        spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, n_words int").repartition(5),
        spark.createDataFrame([(x,) for x in target], "text string"),
        most_words=most_words,
    )
    assert found.columns == ["id", "n_features", "weight", "score", "rank"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == plain_draw(docs, target, most_words)


def test_registered_columns(spark, scratch):
    docs, target = made_up()
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(x,) for x in target], "text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = sampling.documents_like_benchmark(spark, scratch)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"] and {t for _, t in found.dtypes} == {"bigint"}
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == plain_draw(docs, target, 1)


def test_odd_rows(spark):
    long = "sea " * 30
    docs = spark.createDataFrame([(None, long)] + [(i // 2, long) for i in range(40)], "doc_id long, text string")
    target = spark.createDataFrame([], "text string")
    found = sampling.draw_like_target(docs, target).collect()
    assert len(found) == 41 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4]
    assert [(r["score"], r["rank"]) for r in found if r["id"] is None] == [(None, None)]
    assert sampling.draw_like_target(docs.limit(0), target).count() == 0
