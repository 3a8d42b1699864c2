"""Language identification word by word, for texts that may mix languages.

Every word gets a score per language from its letter trigrams.  The script of
the word, found by Unicode range, first narrows the candidates.  Viterbi search
with a penalty for each switch then labels the text in spans; a text's language
is the one that holds most of its letters.  Stretches whose trigrams are no
likelier in any language than random letters count for none of them.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window as W, functions as F

from sylva.llm.common import map_texts, read

#: First code point of each run of scripts that languages share or don't; "" is undecided.
SCRIPT_STARTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic",
    0x0900: "devanagari", 0x0980: "indic", 0x0E00: "thai", 0x0E80: "", 0x10A0: "georgian", 0x1100: "hangul",
    0x1200: "", 0x1E00: "latin", 0x1F00: "greek", 0x2000: "", 0x3040: "kana", 0x3100: "han", 0xAC00: "hangul",
    0xD7B0: "", 0xF900: "han", 0xFB00: "", 0x20000: "han",
}
STARTS, SCRIPTS = list(SCRIPT_STARTS), list(SCRIPT_STARTS.values())
WORD = re.compile(r"[^\W\d_]+")

#: Labelled documents, chosen by hash, that each language is learned from at most, and their longest text.
TRAINING_DOCS = 500
TRAINING_CHARS = 50_000
#: What a language loses at most by one word, and what a change of language costs.
MAX_WORD_LOSS = 5.0
SWITCH_PENALTY = 15.0
#: Words whose scores are kept between texts.
CACHED_WORDS = 200_000
UNDETERMINED = "und"


def script(word: str) -> str:
    return SCRIPTS[bisect_right(STARTS, ord(word[0])) - 1]


def trigrams(word: str) -> list[str]:
    """Letter trigrams, one for each letter of the lower-cased word."""
    padded = f" {word.lower()} "
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


class Model(NamedTuple):
    languages: list[str]
    #: Row of each trigram in ``log_shares``; row 0 stands for those never seen.
    grams: dict[str, int]
    #: Log probability per trigram (row) and language (column).
    log_shares: np.ndarray
    #: Row of each script in ``users``; row 0 stands for those never seen.
    scripts: dict[str, int]
    #: Which languages (columns) use a script (row).
    users: np.ndarray
    #: Log probability, per language, of three typical letters drawn independently.
    chance: np.ndarray


def letter_chance(grams: Counter[str]) -> float:
    """Mean log probability of three letters drawn independently, from the middle letters of ``grams``."""
    letters: Counter[str] = Counter()
    for gram, n in grams.items():
        letters[gram[1]] += n
    shares = np.array(list(letters.values())) / letters.total()
    return 3 * float((shares * np.log(shares)).sum())


def learn(texts: list[tuple[str, str]]) -> Model:
    """A model from (language, text) pairs."""
    counts: dict[str, Counter[str]] = defaultdict(Counter)
    letters: dict[str, Counter[str]] = defaultdict(Counter)
    for lang, text in texts:
        for word, n in Counter(WORD.findall(text)).items():
            letters[lang][script(word)] += n * len(word)
            for gram in trigrams(word):
                counts[lang][gram] += n
    languages = sorted(counts)
    grams = sorted({gram for c in counts.values() for gram in c})
    scripts = sorted({s for c in letters.values() for s in c})
    seen = np.array([[0.0] * len(languages), *([counts[x][g] for x in languages] for g in grams)]) + 0.5
    users = [[letters[x][s] >= 0.05 * letters[x].total() for x in languages] for s in scripts]
    return Model(
        languages,
        {g: i for i, g in enumerate(grams, 1)},
        np.log(seen / seen.sum(0)),
        {s: i for i, s in enumerate(scripts, 1)},
        np.array([[False] * len(languages), *users]),
        np.array([letter_chance(counts[x]) for x in languages]),
    )


class WordScores(dict[str, int]):
    """Row of each word in the arrays below, once ``settle`` has scored the new ones.

    ``letters`` counts all letters, ``learned`` only those of words in a script
    that some language uses.  ``fit`` is how much likelier than random letters
    the word is in the language that suits it best.
    """

    def __init__(self, model: Model) -> None:
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.scores = np.empty((0, len(self.model.languages)))
        self.letters = np.empty(0)
        self.learned = np.empty(0)
        self.fit = np.empty(0)

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        self.new.append(word)
        return row

    def settle(self) -> None:
        """Score new words: what each language loses against the best one.

        Only languages that use the word's script compete.  Where none does, or
        the word has no letter, no language loses anything.
        """
        if not self.new or not self.model.languages:
            return
        grams, scripts = self.model.grams, self.model.scripts
        each = [trigrams(w) for w in self.new]
        rows = [grams.get(g, 0) for x in each for g in x]
        starts = np.cumsum([0, *map(len, each)])[:-1]
        total = np.add.reduceat(self.model.log_shares[rows], starts)
        lettered = np.array([w.isalpha() or any(map(str.isalpha, w)) for w in self.new])
        users = self.model.users[[scripts.get(script(w), 0) for w in self.new]]
        best = np.where(users, total, -np.inf).max(1, keepdims=True)
        lost = np.where(users, np.maximum(total - best, -MAX_WORD_LOSS), -MAX_WORD_LOSS)
        learned = lettered & users.any(1)
        lost[~learned] = 0
        lengths = np.array([len(w) for w in self.new])
        over = np.where(users, total - np.outer(list(map(len, each)), self.model.chance), -np.inf).max(1)
        self.scores = np.concatenate([self.scores, lost])
        self.letters = np.concatenate([self.letters, lengths * lettered])
        self.learned = np.concatenate([self.learned, lengths * learned])
        self.fit = np.concatenate([self.fit, np.where(learned, np.clip(over, -MAX_WORD_LOSS, MAX_WORD_LOSS), 0)])
        self.new = []


def label_words(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word on the best path, where each switch costs ``penalty``."""
    best = int(scores.sum(0).argmax())
    # A stretch in another language pays only if it gains more than one switch costs.
    gain = np.vstack([np.zeros(scores.shape[1]), np.cumsum(scores - scores[:, [best]], axis=0)])
    if (gain - np.minimum.accumulate(gain, axis=0)).max() <= penalty:
        return np.full(len(scores), best)
    rows = scores.tolist()
    total, back = rows[0], []
    for row in rows[1:]:
        top = max(total)
        lead, least = total.index(top), top - penalty
        back.append([i if x >= least else lead for i, x in enumerate(total)])
        total = [max(x, least) + y for x, y in zip(total, row, strict=True)]
    path = [total.index(max(total))]
    for step in reversed(back):
        path.append(step[path[-1]])
    return np.array(path[::-1])


def describe(text: str | None, rows: np.ndarray, words: WordScores) -> tuple[str, float, list[dict]]:
    """Language, the share of the letters that fit it, and the spans in each language, from the rows of the text's words."""
    if not words.model.languages or not (letters := words.letters[rows]).sum():
        return UNDETERMINED, 0.0, []
    labels = label_words(words.scores[rows])
    learned, fit = words.learned[rows], words.fit[rows]
    main = int(np.bincount(labels, learned, len(words.model.languages)).argmax())
    fits = label_words(np.column_stack([fit, np.zeros(len(fit))])) == 0
    score = float(learned[fits & (labels == main)].sum() / letters.sum())
    names = words.model.languages
    if labels.min() == labels.max():
        start = WORD.search(text).start()
        spans = [{"start": start, "end": len(text) - WORD.search(text[::-1]).start(), "lang": names[labels[0]]}]
    else:
        spans = []
        for lang, group in groupby(zip(labels.tolist(), WORD.finditer(text), strict=True), key=lambda x: x[0]):
            own = [m for _, m in group]
            spans.append({"start": own[0].start(), "end": own[-1].end(), "lang": names[lang]})
    return names[main], score, spans


def training_texts(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> list[tuple[str, str]]:
    """At most ``TRAINING_DOCS`` labelled texts per language, those with the least hashes of their ids.

    A bound from each language's row count leaves few ids to rank.  The chosen ids,
    at most ``TRAINING_DOCS`` per language, go to the texts and not the other way.
    Of these, texts of over ``TRAINING_CHARS`` characters are left out.
    """
    ids = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"))
    sizes = ids.groupBy("lang").agg(F.count("*").alias("n"))  # one row per language
    share = F.least(F.lit(1.0), 2.0 * TRAINING_DOCS / F.col("n"))
    few = ids.join(F.broadcast(sizes), "lang").where(F.xxhash64("id") <= share * 2.0**64 - 2.0**63)
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = few.withColumn("rank", rank).where(F.col("rank") <= TRAINING_DOCS).select(F.col("id").alias("__id"))
    usable = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) <= TRAINING_CHARS))
    rows = usable.join(F.broadcast(chosen), F.col(id_col) == F.col("__id"), "left_semi")
    return [(r[0], r[1]) for r in rows.select(lang_col, text_col, id_col).dropDuplicates([lang_col, id_col]).toLocalIterator()]


def identify_languages(
    docs: DataFrame,
    may_train: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``spans``.

    Languages are learned from rows where ``may_train`` holds and ``lang_col``
    isn't NULL; predictions use the text alone.  ``score`` is the share of all
    letters that the predicted language holds and that look like it.  Words in a
    script that no learned language uses decide nothing and only lower the
    score, as do stretches that fit no learned language; a text of nothing else
    has score 0.  Telling such stretches apart takes some ten thousand letters
    to learn from.  A text that is NULL or has no letter is ``und`` with score
    0, as is every text if nothing could be learned.  Columns of ``docs`` named
    like an added one are replaced.
    """
    model = learn(training_texts(docs.where(may_train), id_col, text_col, lang_col))
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])

    def describer() -> Callable[[list[str | None]], list[pa.Array]]:
        words = WordScores(model)

        def columns(texts: list[str | None]) -> list[pa.Array]:
            if len(words) > CACHED_WORDS:
                words.forget()
            rows = [np.array([words[w] for w in WORD.findall(x or "")], np.int64) for x in texts]
            words.settle()
            lang, score, spans = zip(*[describe(x, own, words) for x, own in zip(texts, rows, strict=True)], strict=True)
            return [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(spans, pa.list_(span))]

        return columns

    added = {"lang_pred": "string", "score": "double", "spans": "array<struct<start:int,end:int,lang:string>>"}
    return map_texts(docs, text_col, describer, added, keep_text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs, ~held_out(F.col("doc_id")), keep_text=False)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
