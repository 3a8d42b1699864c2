"""Personal data in texts: fixed patterns, and a semi-Markov CRF for looser notations.

Patterns find plain e-mail and IP addresses, payment cards and international
phone numbers.  Around every other digit or @, a semi-Markov conditional random
field scores whole spans of words (their shape, length and the words before
them) and chooses boundaries and types together by dynamic programming.  It adds
numbers written in other ways, account numbers and credentials.  Words that join
several values, such as links and JSON without blanks, are searched piece by piece.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from random import Random
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sylva.llm.common import map_texts, read

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "account", "secret"]

EMAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: A run of digits matches from its start or not at all, so no match starts within one.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Words or groups of digits in one span, characters in a span of several, and words before a span that are looked at.
MAX_WORDS = 7
MAX_CHARS = 120
CONTEXT_WORDS = 3
OPENING, CLOSING = "\"'<[{=:;,|", "\"'>]}.,;:!?|"


class Span(NamedTuple):
    start: int
    kind: str
    end: int


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def is_octet(digits: str) -> bool:
    value = digits.lstrip("0") or "0"
    return len(value) < 4 and int(value) < 256


def find_emails(text: str) -> Iterator[Span]:
    """E-mail addresses, looked for around each @ so that long runs of letters cost one pass."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_LETTERS:
            start -= 1
        domain = EMAIL_DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield Span(start, "email", domain.end())
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def find_patterns(text: str) -> list[Span]:
    """Spans of the fixed patterns, leftmost first for each kind; matches with wrong digits are dropped."""
    found = list(find_emails(text))
    found += [Span(m.start(), "ip", m.end()) for m in IP.finditer(text) if all(is_octet(x) for x in m.groups())]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(Span(m.start(), "card", m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(Span(m.start(), "phone", m.end()))
    return sorted(found, key=lambda x: (x.start, BASE_KINDS.index(x.kind)))


# The model: words around digits, the features of a span, and the search for the best spans.

CUES = {
    "phone": {"phone", "tel", "telephone", "call", "mobile", "fax", "telefon", "téléphone", "teléfono", "cell"},
    "account": {"account", "iban", "ssn", "passport", "konto", "compte", "cuenta", "security"},
    "card": {"card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"},
    "secret": {"token", "key", "secret", "password", "passwd", "apikey", "api_key", "bearer", "pwd"},
    "count": {"no", "page", "version", "year", "in", "since", "chapter", "isbn", "on", "at", "€", "$", "usd", "eur"},
}


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without quotes and punctuation at its ends."""
    while start < end and text[start] in OPENING:
        start += 1
    while end > start and text[end - 1] in CLOSING:
        end -= 1
    return start, end


def features(span: str, before: list[str]) -> list[str]:
    """What a whole span looks like, and the cue words just before it."""
    digits = sum("0" <= c <= "9" for c in span)
    letters = sum(map(str.isalpha, span))
    shape = re.sub(r"\d+", lambda m: "9" if len(m[0]) < 5 else "99", re.sub(r"[^\W\d_]+", "a", span))
    found = [
        "bias",
        f"digits:{min(digits, 20)}",
        f"letters:{min(letters, 4)}",
        f"shape:{shape[:24]}",
        f"marks:{''.join(sorted({c for c in span if not c.isalnum()}))[:6]}",
        f"words:{span.count(' ')}",
        f"mixed:{len(span) >= 16 and digits and letters >= 3 and ' ' not in span}",
        f"only digits:{digits == len(span)}:{digits >= 12}",
        f"date or amount:{bool(re.fullmatch(r'(19|20)?[0-9]{2}([-/.][0-9]{1,2}){1,2}|[0-9]{1,3}([.,][0-9]{3})*([.,][0-9]{1,2})?|[0-9]{1,2}:[0-9]{2}', span))}",
    ]
    words = {w.lower().strip("\"'=:.,()") for w in before}
    return found + [f"after {cue}" for cue, names in CUES.items() if words & names]


class Edge(NamedTuple):
    """One way on from word ``source`` to word ``target``: a span of ``kind``, or one word of none."""

    source: int
    target: int
    kind: str
    features: list[str]


def edges(text: str, words: list[tuple[int, int]], before: list[str]) -> Iterator[Edge]:
    """All candidate spans over ``words`` that hold a digit or @, and each single word as plain text."""
    context = before + [text[a:b] for a, b in words]
    for i in range(len(words)):
        yield Edge(i, i + 1, "", [])
        for j in range(i + 1, min(len(words), i + MAX_WORDS) + 1):
            start, end = trimmed(text, words[i][0], words[j - 1][1])
            span = text[start:end]
            if len(span) > MAX_CHARS:
                break
            # Every word of a span takes part in it, so none may be an ordinary word.
            if start >= words[i][1] or end <= words[j - 1][0] or not re.search("[0-9@]", text[words[j - 1][0] : end]) and "@" not in span:
                continue
            if sum(w.isalpha() for w in span.split(" ")) > ("@" in span) * 2:
                continue
            own = features(span, context[max(0, i + len(before) - CONTEXT_WORDS) : i + len(before)])
            yield from [Edge(i, j, kind, own) for kind in KINDS]


Weights = dict[tuple[str, str], float]


def score(edge: Edge, weights: Weights) -> float:
    return sum([weights.get((edge.kind, f), 0.0) for f in edge.features])


def best_spans(ways: Iterable[Edge], n_words: int, weights: Weights) -> list[Edge]:
    """The highest-scoring division of the words into spans and plain words."""
    best: list[tuple[float, Edge | None]] = [(0.0, None)] + [(-math.inf, None)] * n_words
    for edge in ways:  # in order of their source
        total = best[edge.source][0] + score(edge, weights)
        if total > best[edge.target][0]:
            best[edge.target] = (total, edge)
    at, path = n_words, []
    while at:
        edge = best[at][1]
        path.append(edge)
        at = edge.source
    return [e for e in reversed(path) if e.kind]


def learn(examples: list[tuple[str, str, str, str]], passes: int = 12, rate: float = 0.3) -> Weights:
    """Weights that make the marked spans likely, by gradient ascent on the conditional likelihood.

    An example is (text before, span, text after, kind); kind is "" for plain text.
    """
    weights: Weights = defaultdict(float)
    lattices = []
    for before, span, after, kind in examples:
        text = f"{before} {span} {after}".strip()
        words = [m.span() for m in re.finditer(r"\S+", text)]
        at = text.index(span)
        goal = {(at, at + len(span), kind)} if kind else set()
        ways = list(edges(text, words, []))
        right = [(*trimmed(text, words[e.source][0], words[e.target - 1][1]), e.kind) in goal for e in ways]
        lattices.append((len(words), ways, right))
    for step in range(passes):
        for n, ways, right in lattices:
            scores = [score(e, weights) for e in ways]
            ahead, behind = [1.0] + [0.0] * n, [0.0] * n + [1.0]
            for e, s in zip(ways, scores, strict=True):
                ahead[e.target] += ahead[e.source] * math.exp(s)
            for e, s in zip(reversed(ways), reversed(scores), strict=True):
                behind[e.source] += behind[e.target] * math.exp(s)
            for e, s, wanted in zip(ways, scores, right, strict=True):
                if e.kind:
                    change = wanted - ahead[e.source] * math.exp(s) * behind[e.target] / ahead[n]
                    if abs(change) > 1e-3:
                        for f in e.features:
                            weights[e.kind, f] += rate / (1 + step / 4) * change / len(e.features) * 3
    return dict(weights)


def notations(seed: int = 0, each: int = 12) -> list[tuple[str, str, str, str]]:
    """Made-up training examples: ``each`` random fillings of every notation below.

    9 stands for a digit, x for a hexadecimal digit and X for a capital or digit.
    """
    spans = {
        "phone": ["(999) 999-9999", "999-999-9999", "999.999.9999", "+99 99 9999999", "+9 (999) 999-9999", "0099 99 9999999", "09999 999999"],
        "card": ["9999 9999 9999 9999", "9999-9999-9999-9999", "9999999999999999", "9999 999999 99999"],
        "account": ["999-99-9999", "DE99 9999 9999 9999 9999", "DE99999999999999999999", "FR9999999999999999999999"],
        "secret": ["x" * 40, "x" * 32, "x" * 64, "sk_" + "x" * 24, "ghp_" + "x" * 36, "AKIA" + "X" * 16],
        "email": ["anna @ example.com", "j.doe99 @ mail.example.org", "anna99@localhost"],
        "ip": ["999.99.9.99", "99.99.999.9"],
        "": ["2099-09-19", "19/09/2019", "19.09.2019", "9,999.99", "9999", "99", "9", "99:99", "9.9.9", "99%", "1999-2009", "99999", "999999", "9.999.999", "99kg", "A9", "#999", "(1999)", "9999 9999", "99 999 999"],
    }
    plain = ["the", "report", "of", "was", "und", "der", "en", "la", "que", "thing", "see", "from", "with", "les"]
    cues = {"phone": ["call", "tel:", "phone"], "card": ["card", "visa"], "account": ["iban", "ssn", "account"], "secret": ["token =", "key:", "password ="]}
    cues[""] = ["page", "in", "since", "on", "$", "no"]
    random = Random(seed)
    drawn_from = {"9": "0123456789", "x": "0123456789abcdef", "X": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"}
    fill = lambda c: random.choice(drawn_from.get(c, c))
    out = []
    for kind, patterns in spans.items():
        for pattern in patterns:
            for _ in range(each):
                before = " ".join(random.choices(plain, k=3)) + random.choice(["", " " + random.choice(cues.get(kind, [""]))])
                out.append((before, "".join(map(fill, pattern)), " ".join(random.choices(plain, k=2)), kind))
    random.shuffle(out)
    return out


@lru_cache(maxsize=1)
def trained_weights() -> Weights:
    return learn(notations())


ISLAND_START = re.compile("[0-9@]")
CUE_WORD = re.compile(r"[^\W\d]+|[€$]")
#: Pieces of long words: unbroken base64 text, or else a run of the characters that credentials and web tokens consist of.
TOKEN = re.compile(
    r"(?<![A-Za-z0-9+/_.~%@-])[A-Za-z0-9+/]{40,}+={0,2}(?![A-Za-z0-9_.~%@-])|[A-Za-z0-9_.~%+@-]++"
)
#: Groups of digits with marks between them, not started by the digits of a %20.
NUMBER = re.compile(r"(?<!%)(?<!%[0-9A-Fa-f])[+(]*+[0-9]++(?:[().+/-]{1,3}+[0-9]++)*+")
GROUP = re.compile(r"[+(]*[0-9]++")
LEAST_TOKEN, LEAST_DIGITS = 15, 7


def is_wordy(token: str) -> bool:
    """Whether most of a token is ordinary words, as in the last part of many links."""
    parts = re.split(r"[^A-Za-z0-9]+", token)
    return 2 * sum(len(x) for x in parts if x.isalpha() and (x[1:].islower() or x.isupper())) > len(token)


def candidates(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Where a long word may hold a credential of any length, or a number of at most ``MAX_WORDS`` groups of digits."""
    for m in TOKEN.finditer(text, start, end):
        low, high = trimmed(text, *m.span())
        if "@" in m[0] or high - low >= LEAST_TOKEN and ISLAND_START.search(text, low, high) and not is_wordy(text[low:high]):
            yield low, high
    for m in NUMBER.finditer(text, start, end):
        groups = [g.span() for g in GROUP.finditer(text, *m.span())]
        for i, (low, _) in enumerate(groups):
            for _, high in groups[i : i + MAX_WORDS]:
                if high - low > MAX_CHARS:
                    break
                if sum("0" <= c <= "9" for c in text[low:high]) >= LEAST_DIGITS:
                    yield low, high


def find_within(text: str, start: int, end: int, weights: Weights) -> Iterator[Span]:
    """Spans that the model finds inside one long word: the best choice of candidates that don't overlap."""
    found = sorted(set(candidates(text, start, end)))
    borders = sorted({x for pair in found for x in pair})
    index = {x: i for i, x in enumerate(borders)}

    def ways() -> Iterator[Edge]:
        at = 0
        for low, high in found:
            while at <= index[low]:
                yield Edge(at, at + 1, "", [])
                at += 1
            own = features(text[low:high], CUE_WORD.findall(text, max(0, low - 60), low)[-CONTEXT_WORDS:])
            yield from [Edge(index[low], index[high], k, own) for k in KINDS if k != "email" or "@" in text[low:high]]
        yield from [Edge(i, i + 1, "", []) for i in range(at, len(borders) - 1)]

    for e in best_spans(ways(), max(0, len(borders) - 1), weights):
        yield Span(borders[e.source], e.kind, borders[e.target])


WORD = re.compile(r"\S+")
#: What joins several values in one word, as in links, settings and JSON without blanks.
JOINT = re.compile(r"[\"{}\[\]<>=&?|;]|[^\W\d_'][:/]|':")


def find_loose(text: str, weights: Weights) -> Iterator[Span]:
    """Spans that the model finds.

    Words without a digit or @ can't start or end a span on their own, so the
    best division of a text is that of each stretch around such words.  Words that
    join several values, or of over ``MAX_CHARS`` characters, are divided on their own.
    """
    island: list[tuple[int, int]] = []
    end = 0

    def solve() -> Iterator[Span]:
        before = text[max(0, island[0][0] - 60) : island[0][0]].split()[-CONTEXT_WORDS:]
        for e in best_spans(edges(text, island, before), len(island), weights):
            start, stop = trimmed(text, island[e.source][0], island[e.target - 1][1])
            yield Span(start, e.kind, stop)

    while hit := ISLAND_START.search(text, end):
        at = hit.start()
        # Start one word earlier, for notations such as "name @ host".
        low = max(end, at - 2 * MAX_CHARS)
        near = [m.span() for m in WORD.finditer(text, low, at + 1)]
        close = WORD.match(text, at)
        word = (near[-1][0], close.end())
        earlier = near[-2:-1] if text[at] == "@" and word[0] == at else []
        following = WORD.search(text, word[1], word[1] + MAX_CHARS) if text[at] == "@" and close[0] == "@" else None
        if following and following.end() == word[1] + MAX_CHARS:
            following = None  # perhaps cut off, so it is looked at on its own
        own = [*earlier, word, *([following.span()] if following else [])]
        if island and text[end : own[0][0]] != " ":
            yield from solve()
            island = []
        free, end = end, own[-1][1]
        if word[1] - word[0] <= MAX_CHARS and not JOINT.search(text, *trimmed(text, *word)):
            island += own
            continue
        if island:
            yield from solve()
            island = []
        start = word[0]
        while start > free and not text[start - 1].isspace():
            start -= 1
        yield from find_within(text, start, word[1], weights)
    if island:
        yield from solve()


def find_spans(text: str, weights: Weights) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and those with the model's added where they overlap none.

    Of a long credential that holds a pattern's span by chance, the rest is added.
    """
    base = find_patterns(text)
    taken = sorted((x.start, x.end) for x in base)
    added, i = [], 0
    for x in find_loose(text, weights):
        while i < len(taken) and taken[i][1] <= x.start:
            i += 1
        if all(b <= x.start or a >= x.end for a, b in taken[i : i + 4]):
            added.append(x)
        elif x.end - x.start > MAX_CHARS:
            at, k = x.start, i
            while k < len(taken) and taken[k][0] < x.end:
                if taken[k][0] > at:
                    added.append(Span(at, x.kind, taken[k][0]))
                at, k = max(at, taken[k][1]), k + 1
            if at < x.end:
                added.append(Span(at, x.kind, x.end))
    return base, sorted([*base, *added], key=lambda x: (x.start, KINDS.index(x.kind)))


def masked(text: str | None, spans: list[Span]) -> str | None:
    """``text`` with the name of its kind in place of each span; of overlapping spans the first counts."""
    parts, end = [], 0
    for x in spans:
        if x.start >= end:
            parts += [text[end : x.start], f"<{x.kind}>"]
        end = max(end, x.end)
    return text if not parts else "".join([*parts, text[end:]])


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the texts, but with ``base`` and ``spans``: the patterns' finds, and those with the model's.

    Each span has its kind, start and end in code points.  Pattern spans of
    different kinds may overlap; model spans overlap nothing.  NULL texts have
    none.  Columns of ``docs`` named like an added one are replaced.
    """
    weights = trained_weights()
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def columns(texts: list[str | None]) -> list[pa.Array]:
        found = [find_spans(x or "", weights) for x in texts]
        return [pa.array([[s._asdict() for s in pair[k]] for pair in found], pa.list_(span)) for k in range(2)]

    spans = "array<struct<kind:string,start:int,end:int>>"
    return map_texts(docs, text_col, lambda: columns, {"base": spans, "spans": spans}, keep_text=False)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with all personal data in its texts replaced by the name of its kind; NULL stays NULL."""
    weights = trained_weights()

    def columns(texts: list[str | None]) -> list[pa.Array]:
        return [pa.array([masked(x, find_spans(x or "", weights)[1]) for x in texts], pa.string())]

    return map_texts(docs, text_col, lambda: columns, {text_col: "string"}).select(docs.columns)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document.

    The counts and the digest cover the patterns' spans, ``spans`` all of them.
    """

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )
