"""Document operators against brute-force versions, on small made-up rows that include odd ones."""

import base64
import hashlib
import itertools
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from sylva.llm import divergence, language_id, line_dedup, passage_dedup, pii, simhash, suffix_array, warc

SCHEMA = "doc_id long, text string, lang string, kept_text string, __text string"
#: Made up: empty and blank texts, repeated and shared lines, copies, and a text with one very long word.
SHARED = "this passage of well over fifty bytes stands in several of the documents, word for word"
ENGLISH = "the cat and the dog of the house went to the river and it was cold in the evening "
GERMAN = "der hund und die katze von dem haus gingen zu dem fluss und es war kalt am abend "
TEXTS = [
    None, "", " \n\t", "a", SHARED, f"Before. {SHARED}!\nAfter, there is more.", f"{SHARED}\n{SHARED}\n  {SHARED.upper()}",
    ENGLISH * 5, ENGLISH * 5, GERMAN * 5, ENGLISH * 4 + "\n" + GERMAN * 4, "x" * 40_000, "é" * 60 + SHARED[:49],
    "one two three four five six seven eight nine ten\n\none two three four five six seven eight nine ten",
    "日本語のテキスト", "12345 !!! ###",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, {7: "en", 8: "en", 9: "de"}.get(i), "own", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, SHARED, None, None, None)], SCHEMA)


def by_id(df, key):
    return {r[key]: r for r in df.collect() if r[key] is not None}


def test_lines_of_earlier_documents_go(docs):
    found = by_id(line_dedup.drop_repeated_lines(docs), "doc_id")
    lower = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    first = {}
    for i, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            first.setdefault(lower(line), i)
    for i, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(lower(x)) < 10 or first[lower(x)] == i]
        assert (found[i]["kept_text"], found[i]["n_lines"], found[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_lines_of_an_empty_table(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_passages_of_earlier_documents_go(docs):
    found = by_id(passage_dedup.remove_passages(docs), "doc")
    seen = set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        own = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {j for k, x in enumerate(own) if x in seen for j in range(k, k + 50)}
        seen.update(own)
        assert found[i]["kept"] == bytes(b for j, b in enumerate(data) if j not in gone)
        assert found[i]["n_removed"] == len(gone) and found[i]["n_spans"] == len(gone - {j + 1 for j in gone})


def test_suffixes_are_in_order():
    draw = random.Random(3)
    for _ in range(100):
        text = [draw.randint(1, draw.randint(1, 4)) for _ in range(draw.randint(0, 60))] * draw.randint(1, 3) + [0]
        order = suffix_array.suffix_array(np.array(text, np.uint16))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = suffix_array.permuted_prefixes(np.array(text, np.uint16), order)
        for a, b in zip(order.tolist(), order[1:].tolist()):
            assert shared[b] == next(k for k in itertools.count() if text[a + k] != text[b + k])
        assert shared[order[0]] == 0


def test_shared_texts_of_one_letter_take_little_time():
    began = time.monotonic()
    first, second = passage_dedup.first_owners([b"a" * 2_000_000, b"a" * 1_999_999 + b"b"], np.array([7, 3]), 50)
    assert time.monotonic() - began < 60
    assert (first == 3).all() and (second == 3).all()


def test_counts_of_repeated_words(docs):
    found = by_id(divergence.judge_histograms(docs), "doc_id")
    for i, text in enumerate(TEXTS):
        words, places = re.findall(r"[^\x20\x09-\x0D]+", text or ""), defaultdict(list)
        for k in range(len(words) - 4):
            places[tuple(words[k : k + 5])].append(k)
        repeated = {j for at in places.values() if len(at) > 1 for k in at for j in range(k, k + 5)}
        assert (found[i]["n_words"], found[i]["n_repeat_words"]) == (len(words), len(repeated))
        assert found[i]["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_noise_is_far_from_every_language(spark):
    draw = random.Random(5)
    clean = lambda: " ".join(draw.sample(ENGLISH.split() * 12, 200))
    noise = lambda: " ".join(draw.choices(["###", "@@", "QX|", "$$$$", "%%7"], k=200))
    rows = [(i, noise() if i % 10 == 0 else clean(), "en") for i in range(50)]
    found = by_id(divergence.judge_histograms(spark.createDataFrame(rows, "doc_id long, text string, lang string")), "doc_id")
    assert {i for i in found if not found[i]["kept"]} == set(range(0, 50, 10))


def test_every_labelled_language_has_a_reference(spark):
    draw = random.Random(6)
    languages = {
        "en": ENGLISH, "de": GERMAN,
        "pl": "kot i pies z domu poszli nad rzekę i było zimno wieczorem ale nie padał deszcz więc się nie bali ",
        "ru": "кот и собака из дома пошли к реке и было холодно вечером но не было дождя и они не боялись ",
    }
    text = lambda lang: " ".join(draw.sample(languages[lang].split() * 12, 150))
    noise = lambda: " ".join(draw.choices(["###", "@@", "QX|", "$$$$", "%%7"], k=150))
    rows = [(i, text(lang), lang) for i, lang in enumerate([*languages] * 12)]
    # One language has too few documents for a reference, so its text isn't judged; noise is, labelled or not.
    rows += [(100, " ".join(["kissa", "ja", "koira", "talosta", "menivät", "joelle", "illalla"][i % 7] + "aeiouyäö"[i % 8] for i in range(150)), "fi")]
    rows += [(101, noise(), "pl"), (102, noise(), None), (103, text("pl"), None)]
    found = by_id(divergence.judge_histograms(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_word_distance=0.5), "doc_id")
    assert found[100]["word_distance"] is None and found[103]["word_distance"] < 0.2
    assert max(found[i]["word_distance"] for i in range(48)) < 0.2
    assert not found[101]["kept"] and not found[102]["kept"]


def test_languages_and_spans(docs):
    found = by_id(language_id.identify_languages(docs, F.lit(True)), "doc_id")
    assert [found[i]["lang_pred"] for i in (0, 1, 2, 15)] == ["und"] * 4
    assert [found[i]["lang_pred"] for i in (7, 9)] == ["en", "de"]
    mixed = found[10]
    assert [s["lang"] for s in mixed["spans"]] == ["en", "de"] and 0.4 < mixed["score"] < 0.6
    assert found[14]["lang_pred"] in ("en", "de")  # letters of a script never learned


def test_foreign_texts_score_low_and_are_left_out(spark):
    # Made up: two languages of random words from their own syllables, and texts in neither.
    draw = random.Random(2)
    syllables = {"en": ["the", "ing", "er", "an", "on", "st"], "de": ["der", "sch", "ein", "ung", "ge", "ich"]}
    prose = lambda lang: " ".join("".join(draw.choices(syllables[lang], k=draw.randint(1, 3))) for _ in range(200))
    russian, polish = "Люди рождаются свободными и равными " * 9, "wszyscy ludzie rodzą się wolni i równi pod względem praw " * 9
    half = prose("en")
    own = {100: russian, 101: "人人生而自由在尊严和权利上一律平等" * 9, 102: polish, 103: half + " " + "ж" * sum(map(str.isalpha, half))}
    rows = [(i, prose(lang), lang) for i, lang in enumerate(["en", "de"] * 40)] + [(i, x, None) for i, x in own.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = by_id(language_id.identify_languages(docs, F.lit(True)), "doc_id")
    assert all(found[i]["lang_pred"] == lang and found[i]["score"] > 0.9 for i, _, lang in rows if lang)
    assert [found[i]["score"] for i in (100, 101, 102)] == [0, 0, 0]
    assert found[103]["lang_pred"] == "en" and abs(found[103]["score"] - 0.5) < 0.01
    assert set(by_id(corpus_pipeline.keep_languages(spark, docs, ""), "doc_id")) == {*range(80), 103}


def test_fingerprints_link_within_four_bits(spark, docs):
    found = simhash.near_duplicates(docs).collect()
    words = SHARED.split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    fps = {r["doc"]: r["fp"] & (2**64 - 1) for r in found}
    assert fps[4] == bits and fps[0] == fps[1] == fps[2] == 0
    groups = {r["doc"]: r["component"] for r in found}
    assert groups[8] == 7 and groups[2] == 0 and groups[None] == 4


def test_close_fingerprints_are_all_found(spark):
    draw = random.Random(1)
    fps = [draw.getrandbits(64) for _ in range(50)]
    for _ in range(150):
        x = draw.choice(fps)
        for bit in draw.sample(range(64), draw.randint(1, 6)):
            x ^= 1 << bit
        fps.append(x)
    fps = sorted(set(fps))
    near = lambda x: [y for y in fps if (x ^ y).bit_count() <= 4]
    group = {}
    for x in fps:
        todo = [x]
        while todo:
            y = todo.pop()
            if y not in group:
                group[y] = x
                todo += near(y)
    signed = np.array(fps, np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(x,) for x in signed], "fp long"), 4)
    roots = {r["node"]: r["root"] for r in simhash.components(links).collect()}
    same = defaultdict(set)
    for x, s in zip(fps, signed, strict=True):
        same[group[x]].add(roots.get(s, s))
    assert all(len(x) == 1 for x in same.values()) and len(set.union(*same.values())) == len(same)


def test_personal_data(spark):
    # Made-up contact details, numbers and credentials.
    text = "Ask bob.12@mail.example.com, 10.0.0.1 or +1 (243) 555-5526; card 4111 1111 1111 1111. Call (555) 123-4567, token = \"0b96a8c8d79c4a5085c919698889f59b72ab7bb6\" since 2024-01-31."
    weights = pii.trained_weights()
    base, spans = pii.find_spans(text, weights)
    assert [(s.kind, text[s.start : s.end]) for s in base] == [
        ("email", "bob.12@mail.example.com"), ("ip", "10.0.0.1"), ("phone", "+1 (243) 555-5526"), ("card", "4111 1111 1111 1111"),
    ]
    assert {s.kind for s in spans} - {s.kind for s in base} == {"secret"} and len(spans) == 6
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "In 1999 there were 12,345 cats.")], "doc_id long, text string")
    masked = by_id(pii.mask_personal_data(rows), "doc_id")
    assert masked[1]["text"].startswith("Ask <email>, <ip> or <phone>; card <card>. Call <phone>, token = \"<secret>\"")
    assert [masked[i]["text"] for i in (2, 3, 4)] == [None, "", "In 1999 there were 12,345 cats."]
    assert pii.find_patterns("1" * 30_000 + "a" * 30_000 + "@") == []


def test_personal_data_in_long_words():
    # Made-up tokens, keys and numbers.
    draw = random.Random(4)
    some = lambda n, letters="ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789": "".join(draw.choices(letters, k=n))
    web, key, base64_text = f"eyJ{some(40)}.eyJ{some(300)}-{some(30)}.{some(43)}", some(64, "0123456789abcdef"), f"{some(70)}/{some(9)}+{some(90)}=="
    link = "https://files.example.com/reports/some-long-title-about-the-10-best-boats-in-the-old-harbour-of-the-town?lang=en&signature="
    cases = [
        (f"Bearer {web} was sent", "Bearer <secret> was sent"),
        (f"see {link}{key}&page=2 there", f"see {link}<secret>&page=2 there"),
        ('{"name":"x","note":"%s","phone":"555-123-4567","year":1999,"ssn":"123-45-6789","day":"2024-01-31"}' % ("word," * 20),
         '{"name":"x","note":"%s","phone":"<phone>","year":1999,"ssn":"<account>","day":"2024-01-31"}' % ("word," * 20)),
        ("请" * 300 + "555-123-4567" + "谢" * 100, "请" * 300 + "<phone>" + "谢" * 100),
        (f'{{"key":"{base64_text}"}}', '{"key":"<secret>"}'),
        ("a" * 500 + "1" + some(50), "<secret>"),
        (link, link),
    ]
    weights = pii.trained_weights()
    for text, wanted in cases:
        assert pii.masked(text, pii.find_spans(text, weights)[1]) == wanted
    card = "x4111111111111111x"
    assert pii.masked(web + card + web, pii.find_spans(web + card + web, weights)[1]) == "<secret><card><secret>"


def test_personal_data_in_short_joined_words():
    # Made-up numbers, addresses and keys.
    cases = [
        ('{"note":"","phone":"555-123-4567","ssn":"123-45-6789"}', '{"note":"","phone":"<phone>","ssn":"<account>"}'),
        ("see https://x.example.com/a?token=0b96a8c8d79c4a5085c919698889f59b72ab7bb6&page=2", "see https://x.example.com/a?token=<secret>&page=2"),
        ("mailto:anna99@localhost or Tel:555-123-4567", "mailto:<email> or Tel:<phone>"),
        ('{"id":12345678,"year":"1999","price":"12.50"}', '{"id":12345678,"year":"1999","price":"12.50"}'),
        ('<a href="http://h.org/2019/05/story-12345.html">1,234,567 on 19/09/2019 at 12:30</a>',) * 2,
    ]
    weights = pii.trained_weights()
    for text, wanted in cases:
        assert pii.masked(text, pii.find_spans(text, weights)[1]) == wanted


def test_fixed_patterns_equal_plain_expressions():
    luhn = lambda d: sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(d))) % 10 == 0
    digits = lambda x: re.sub("[^0-9]", "", x)
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 14 <= len(digits(x)) <= 19 and luhn(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 10 <= len(digits(x)) <= 15),
    }
    draw, found = random.Random(6), set()
    parts = ["@", "@", ".", ".", "a", "B-", "+", "+4", " ", " ", "(", ")", "-", "0", "7", "12", "255", "256", "٣", "é", "1.2.3.4", "4111 1111 1111 1111", "555-0100", "\n"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        wanted = [(m.start(), k, m.end()) for k, (p, ok) in plain.items() for m in re.finditer(p, text) if ok(m[0])]
        found.update(k for _, k, _ in wanted)
        assert [tuple(s) for s in pii.find_patterns(text)] == sorted(wanted, key=lambda x: (x[0], list(plain).index(x[1]))), text
    assert found == set(plain)


def test_labels_lie_on_the_best_path():
    draw = np.random.default_rng(8)
    for _ in range(200):
        scores = -draw.integers(0, 6, (draw.integers(1, 7), 3)).astype(float)
        value = lambda path: sum(scores[i, x] for i, x in enumerate(path)) - 4 * sum(a != b for a, b in zip(path, path[1:]))
        best = max(map(value, itertools.product(range(3), repeat=len(scores))))
        assert value(language_id.label_words(scores, 4).tolist()) == best


def test_training_texts_are_bounded_per_language(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_DOCS", 20)
    rows = [(i, f"text {i}", "en" if i % 4 else "de") for i in range(2000)] + [(i, "same id", "fr") for i in [5000] * 50 + [5001]] + [(6000, "none", None)]
    found = language_id.training_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "doc_id", "text", "lang")
    counts = Counter(lang for lang, _ in found)
    assert counts["en"] == counts["de"] == 20 and counts["fr"] <= 2 and None not in counts


def test_archives_round_trip(spark, scratch):
    tricky = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    bodies = {1: "same", 2: "same", 3: None, 4: tricky, 5: "é" * 5000, 6: "", 7: "same"}
    pages = spark.createDataFrame([(i, f"http://h/{i}\n", b) for i, b in bodies.items()], "page_id long, url string, html string")
    pages.write.parquet(f"{scratch}/pages.parquet")
    found = by_id(warc.archived_pages(spark, scratch), "page_id")
    assert {i: r["refers_to"] for i, r in found.items()} == {1: 7, 2: 7, 3: 6, 4: None, 5: None, 6: None, 7: None}
    for i, body in bodies.items():
        data = (body or "").encode()
        assert found[i]["payload_bytes"] == len(data)
        assert found[i]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert found[i]["record_type"] == ("revisit" if found[i]["refers_to"] else "response")
