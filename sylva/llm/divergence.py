"""Quality rules that compare a document's histograms with its language's.

Two histograms describe a text: its characters by class, and its words by
which common word they are.  A language's common words are those that most of
its labelled documents have, and its reference is the mean histogram of these
documents.  Text that no reference resembles, by Jensen-Shannon distance, is
markup debris, word lists or noise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sylva.llm.common import BLANKS, let, read, stage

#: Common words that tell each language's texts from others.
WORDS_PER_LANGUAGE = 16
#: A language has a reference if so many documents, and this share of all labelled ones, are written in it.
MIN_LANGUAGE_DOCS = 10
MIN_LANGUAGE_SHARE = 0.001
#: Lower-case letters, blanks, upper-case letters, digits; symbols and the rest follow.
CLASS_PATTERNS = [r"\p{Ll}", r"\s", r"[\p{L}&&[^\p{Ll}]]", r"\p{N}"]
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
#: Shorter texts give too few counts for a histogram to mean anything.
MIN_CLASS_CHARS = 200
MIN_HISTOGRAM_WORDS = 100
MAX_CLASS_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.3


def split_words(text: Column) -> Column:
    """Words of ``text`` between ASCII blanks; none for NULL."""
    spaced = F.coalesce(text, F.lit(""))
    for blank in BLANKS[1:]:
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(spaced, " ", -1), "")


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words covered by ``window``-word runs that occur twice or more.

    Runs are compared by 64-bit hashes, within one text only.
    """

    starts_at = F.when(F.size(words) < window, F.array().cast("array<int>")).otherwise(
        F.sequence(F.lit(1), F.size(words) - window + 1)
    )
    runs = F.transform(starts_at, lambda i: F.xxhash64(F.slice(words, i, window)))

    def starts(ordered: Column) -> Column:
        """Where repeated runs start, from (hash, start) pairs in order."""
        twin = lambda x, other: F.coalesce(other["h"] == x["h"], F.lit(False))
        repeated = F.filter(
            ordered, lambda x, k: twin(x, F.get(ordered, k - 1)) | twin(x, F.get(ordered, k + 1))
        )
        return F.sort_array(F.transform(repeated, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, k: F.least(F.lit(window), F.coalesce(F.get(at, k + 1) - p, F.lit(window))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    def count(h: Column) -> Column:
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
            let(let(pairs, starts), covered)
        )

    return let(runs, count)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the same text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def class_histogram(text: Column) -> Column:
    """Characters per class; each class leaves less text for the next to search."""

    def step(rest: Column, patterns: list[str]) -> Column:
        if not patterns:
            return F.array(F.length(rest).cast("long"))
        left = F.regexp_replace(rest, f"{patterns[0]}+", "")
        return let(
            left,
            lambda x: F.concat(F.array((F.length(rest) - F.length(x)).cast("long")), step(x, patterns[1:])),
        )

    return let(F.coalesce(text, F.lit("")), lambda x: step(x, [*CLASS_PATTERNS, f"[{SYMBOLS}]"]))


def common_words(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, list[str]]:
    """The words that most documents of each language have, by language.

    All labelled documents count.  At most ``1 / MIN_LANGUAGE_SHARE`` languages
    qualify, so few rows reach the driver.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL")
    least = max(MIN_LANGUAGE_DOCS, MIN_LANGUAGE_SHARE * labelled.count())
    languages = [r["lang"] for r in labelled.groupBy("lang").count().where(F.col("count") >= least).collect()]
    each = labelled.where(F.col("lang").isin(languages)).select(
        "lang", F.explode(F.array_distinct(split_words(F.lower("text")))).alias("word")
    )
    by_docs = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top = (
        each.groupBy("lang", "word")
        .count()
        .where(F.col("word").rlike(r"^[\p{L}\p{M}]+$"))
        .withColumn("rank", F.row_number().over(by_docs))
        .where(F.col("rank") <= WORDS_PER_LANGUAGE)
        .collect()
    )
    return {lang: sorted(r["word"] for r in top if r["lang"] == lang) for lang in languages}


def word_histogram(words: Column, common: list[str]) -> Column:
    """Occurrences of each ``common`` word, then of all other words."""
    if not common:
        return F.array(F.size(words).cast("long"))
    known = F.filter(words, lambda w: w.isin(sorted({*common, *map(str.capitalize, common), *map(str.upper, common)})))
    joined = F.concat(F.lit("|"), F.lower(F.array_join(known, "||")), F.lit("|"))
    each = lambda s: F.transform(
        F.array(*[F.lit(f"|{w}|") for w in common]),
        lambda w: ((F.length(s) - F.length(F.replace(s, w, F.lit("")))) / F.length(w)).cast("long"),
    )
    total = lambda x: F.aggregate(x, F.lit(0).cast("long"), lambda a, b: a + b)
    return let(let(joined, each), lambda x: F.concat(x, F.array(F.size(words).cast("long") - total(x))))


def text_features(
    docs: DataFrame, common: list[str], id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Counts and both histograms of every text, one narrow row each."""
    text = F.col(text_col)
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(lang_col).alias("lang"),
        let(
            split_words(text),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                repeated_words(w).alias("n_repeat_words"),
                word_histogram(w, common).alias("words"),
            ),
        ).alias("w"),
        F.length(F.regexp_replace(F.coalesce(text, F.lit("")), f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        class_histogram(text).alias("classes"),
    ).select(
        "doc_id", "lang", "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words", "w.words", "classes"
    ).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    )


def language_references(features: DataFrame, languages: list[str], n_words: int) -> dict[str, dict[str, list[float]]]:
    """Histogram shares of each language over all its documents that pass the base rules.

    One row per language reaches the driver.
    """
    sums = {"classes": len(CLASS_PATTERNS) + 2, "words": n_words + 1}
    rows = (
        features.where(F.col("lang").isin(languages) & ~F.col("base_failed"))
        .groupBy("lang")
        .agg(*[F.array(*[F.sum(F.col(c)[i]) for i in range(n)]).alias(c) for c, n in sums.items()])
        .collect()
    )
    return {r["lang"]: {c: [x / max(1, sum(r[c])) for x in r[c]] for c in sums} for r in rows}


def js_distance(counts: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of counts and a reference."""

    def term(p: Column, q: Column) -> Column:
        part = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
        return part(p) + part(q)

    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    return let(
        total.cast("double"),
        lambda n: F.sqrt(
            F.greatest(
                F.lit(0.0),
                F.aggregate(
                    F.zip_with(counts, F.array(*map(F.lit, reference)), lambda c, q: term(c / n, q)),
                    F.lit(0.0),
                    lambda a, b: a + b,
                )
                / 2,
            )
        ),
    )


def judge_histograms(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_class_distance: float = MAX_CLASS_DISTANCE,
    max_word_distance: float = MAX_WORD_DISTANCE,
) -> DataFrame:
    """Counts, distances to the nearest reference, and whether to keep each document.

    A text fails if it has under ``MIN_WORDS`` words, if repeated runs cover
    over ``MAX_REPEAT_PERCENT`` percent of its words, or if a histogram is
    farther than allowed from every language's.  Histograms of texts under
    ``MIN_CLASS_CHARS`` characters or ``MIN_HISTOGRAM_WORDS`` words aren't
    judged, nor are texts labelled with a language that too few documents have
    for a reference, nor any text where no language has one; their distance is
    NULL.  NULL texts have no words and fail.  Repeated rows are judged alike.
    """
    by_language = common_words(docs, text_col, lang_col)
    common = sorted({w for words in by_language.values() for w in words})
    features = stage(text_features(docs, common, id_col, text_col, lang_col), "text-features")
    found = language_references(features, list(by_language), len(common))
    references = found.values()
    comparable = F.col("lang").isNull() | F.col("lang").isin(list(found))

    def nearest(column: str, guard: Column) -> Column:
        each = [js_distance(F.col(column), r[column]) for r in references]
        return F.when(guard & comparable, F.array_min(F.array(*each))) if each else F.lit(None).cast("double")

    chars = F.aggregate("classes", F.lit(0).cast("long"), lambda a, b: a + b)
    near = lambda column, most: F.coalesce(F.col(column) <= most, F.lit(True))
    return (
        features.withColumn("class_distance", nearest("classes", chars >= MIN_CLASS_CHARS))
        .withColumn("word_distance", nearest("words", F.col("n_words") >= MIN_HISTOGRAM_WORDS))
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & near("class_distance", max_class_distance)
            & near("word_distance", max_word_distance),
        )
        .drop("lang", "classes", "words")
    )


def histogram_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the histogram verdict of every document."""
    return judge_histograms(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance",
    )
