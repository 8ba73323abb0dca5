"""Quality rules: repetition limits and divergence from language references.

The first rules read counts off a text: words, symbols, repeated lines, and
words inside five-word windows that occur more than once.  The second rules
compare the text's histogram of character classes, and that of common words,
with the references of all languages by Jensen-Shannon distance; a text that is
far from every language is rejected.  References are sums over the corpus
itself, without the texts that are far from the median text of every language,
so that junk has no part in them.  The fewer words a text has, the further chance
takes its word histogram from the reference, and the more is allowed; the
shortest texts are not judged by distance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.llm.storage import stored
from mixlens.sources.crm import read_table

# Frequent function words of each language that has a reference.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "on", "was"],
    "de": ["der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist"],
    "fr": ["le", "les", "et", "des", "un", "une", "du", "dans", "qui", "pour", "au", "sur"],
    "es": ["el", "los", "y", "del", "se", "las", "por", "con", "no", "su", "para", "al"],
}
LISTED = sorted({w for words in COMMON_WORDS.values() for w in words})
CLASSES = ["letters", "capitals", "digits", "symbols", "marks", "spaces"]

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# Texts with fewer words are not compared with references.
MIN_COMPARED_WORDS = 40
MAX_CLASS_DISTANCE = 0.18
# Numbers and addresses move the characters of a short text, but not its words: with
# this share of common words, more distance is allowed.
MIN_COMMON_SHARE = 0.07
MAX_CLASS_DISTANCE_WITH_COMMON = 0.3
# For endless texts; chance adds WORD_CHANCE / sqrt(words).
MAX_WORD_DISTANCE = 0.12
WORD_CHANCE = 2.0
MAX_WORD_DISTANCE_SHORT = 0.35

SPACES = r"[ \t-\r]+"


# Columns that the rules add to a table.
RESULTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "classes", "common",
    "class_distance", "word_distance", "common_share", "base_failed", "kept",
]


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with the counts that the rules read; a null text has no words.

    Columns that are named like a result of the rules are replaced.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` and the histograms ``classes`` and ``common``.
    """
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    after = lambda h, i, k: F.get(h, i + k)
    of_letters = F.length("_joined") - F.length("_rest")
    kept = [c for c in docs.columns if c != "text" and c not in RESULTS]
    step = docs.select(F.struct(*kept).alias("_kept"), F.coalesce("text", F.lit("")).alias("_text"))
    step = step.withColumn("_words", F.array_remove(F.split("_text", SPACES), "")).withColumn("_lines", lines)
    step = step.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_joined": F.array_join("_words", ""),
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
            "_common": F.filter("_words", lambda w: w.isin(LISTED)),
        }
    )
    step = step.withColumns(
        {
            "word_chars": F.length("_joined").cast("long"),
            "_rest": F.regexp_replace("_joined", r"\p{L}+", ""),
            "_capitals": F.length(F.regexp_replace("_joined", r"\P{Lu}+", "")),
            "_windows": F.slice(
                F.transform("_hashes", lambda x, i: F.xxhash64(x, *[after(F.col("_hashes"), i, k) for k in range(1, WINDOW)])),
                1,
                F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0)),
            ),
            "common": F.transform(
                F.array(*map(F.lit, LISTED)), lambda w: F.size("_common") - F.size(F.array_remove("_common", w))
            ),
        }
    )
    step = step.withColumns(
        {
            "n_symbols": F.length(F.regexp_replace("_rest", r"[^#*$%&|<>]+", "")).cast("long"),
            "_digits": F.length(F.regexp_replace("_rest", r"[^0-9]+", "")),
            "n_repeat_words": F.when(
                F.size(F.array_distinct("_windows")) < F.size("_windows"), _covered(F.col("_windows"))
            ).otherwise(F.lit(0)).cast("long"),
        }
    )
    classes = [
        of_letters - F.col("_capitals"),
        F.col("_capitals"),
        F.col("_digits"),
        F.col("n_symbols"),
        F.length("_rest") - F.col("_digits") - F.col("n_symbols"),
        F.length("_text") - F.length("_joined"),
    ]
    counted = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return step.select("_kept.*", *counted, F.array(*[c.cast("long") for c in classes]).alias("classes"), "common")


def _covered(windows: Column) -> Column:
    """Words inside windows whose hash occurs more than once."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # One-element arrays bind a value, so that it is worked out once.
    repeated = F.transform(
        F.array(ordered),
        lambda s: F.sort_array(
            F.transform(
                F.filter(s, lambda x, i: (x["h"] == F.get(s, i + 1)["h"]) | (x["h"] == F.get(s, i - 1)["h"])),
                lambda x: x["i"],
            )
        ),
    )
    lengths = F.transform(
        repeated, lambda p: F.transform(p, lambda at, i: F.least(F.coalesce(F.get(p, i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
    )
    return F.aggregate(lengths[0], F.lit(0), lambda total, x: total + x)


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda c: c / F.greatest(total, F.lit(1)))


def js_distance(p: Column, q: list[float]) -> Column:
    """Jensen-Shannon distance, 0 to 1, between histogram ``p`` and the reference ``q``."""

    def term(x: Column, y: Column) -> Column:
        part = lambda v: F.when(v > 0, v * F.log2(2 * v / (x + y))).otherwise(0.0)
        return part(x) + part(y)

    total = F.aggregate(F.zip_with(p, F.array(*map(F.lit, q)), term), F.lit(0.0), lambda a, b: a + b)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _nearest(p: Column, references: list[list[float]]) -> Column:
    """Distance between ``p`` and the closest reference; 0 without any."""
    found = [js_distance(p, q) for q in references]
    return reduce(F.least, found) if len(found) > 1 else found[0] if found else F.lit(0.0)


def _class_shares() -> Column:
    return _shares(F.col("classes"), F.aggregate("classes", F.lit(0).cast("long"), lambda a, b: a + b))


def _median_classes(known: DataFrame) -> list[list[float]]:
    """Class shares of the median text of each language, which junk does not move while it is the smaller part."""
    shares = known.select("lang", _class_shares().alias("shares"))
    medians = [F.percentile_approx(F.col("shares")[i], 0.5, 1000) for i in range(len(CLASSES))]
    # One row for each language at most.
    rows = [values for _, *values in shares.groupBy("lang").agg(*medians).collect()]
    return [[x / sum(values) for x in values] for values in rows if sum(values)]


def _summed(known: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Class and common-word shares per language, over all texts of ``known`` together."""
    sums = [F.sum(F.col("classes")[i]) for i in range(len(CLASSES))] + [F.sum(F.col("common")[i]) for i in range(len(LISTED))]
    found = {}
    # One row for each language at most.
    for lang, total, *values in known.groupBy("lang").agg(F.sum("n_words"), *sums).collect():
        chars, words = values[: len(CLASSES)], values[len(CLASSES) :]
        found[lang] = [x / sum(chars) for x in chars], [x / total for x in words] + [1 - sum(words) / total]
    return found


def language_references(counts: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Class and common-word shares per language of ``COMMON_WORDS``, summed over the corpus without its junk.

    A language whose texts are all far from the median texts is summed whole.
    """
    known = counts.filter(F.col("lang").isin(list(COMMON_WORDS)) & ~base_failed())
    near = _nearest(_class_shares(), _median_classes(known)) <= MAX_CLASS_DISTANCE
    return _summed(known) | _summed(known.filter(near))


def near_a_language() -> Column:
    """Whether ``class_distance`` and ``word_distance`` are those of natural text of ``n_words`` words."""
    classes = F.when(F.col("common_share") >= MIN_COMMON_SHARE, MAX_CLASS_DISTANCE_WITH_COMMON).otherwise(MAX_CLASS_DISTANCE)
    words = F.least(MAX_WORD_DISTANCE + WORD_CHANCE / F.sqrt(F.greatest("n_words", F.lit(1))), F.lit(MAX_WORD_DISTANCE_SHORT))
    return (F.col("class_distance") <= classes) & (F.col("word_distance") <= words)


def judged(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with counts, distances, ``base_failed`` and ``kept``.

    ``docs`` needs ``text`` and ``lang``; rows with a null or unlisted language
    are judged but add nothing to references.  Without any reference only the
    base rules hold.  Repeated rows get equal results; blank texts are rejected.
    """
    counts = stored(text_counts(docs), "quality-counts")
    references = language_references(counts)
    listed = F.aggregate("common", F.lit(0), lambda a, b: a + b)
    words = _shares(F.concat("common", F.array(F.col("n_words") - listed)), F.col("n_words"))
    shares = counts.withColumns({"_classes": _class_shares(), "_shares": words})
    return (
        shares.withColumn("class_distance", _nearest(F.col("_classes"), [c for c, _ in references.values()]))
        .withColumn("word_distance", _nearest(F.col("_shares"), [w for _, w in references.values()]))
        .withColumn("common_share", 1 - F.element_at("_shares", -1))
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & ((F.col("n_words") < MIN_COMPARED_WORDS) | near_a_language()))
        .drop("_classes", "_shares", "classes", "common", "common_share")
    )


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with the columns they came with."""
    return judged(docs.select(F.struct("*").alias("row"), "text", "lang")).filter("kept").select("row.*")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return judged(docs).drop("lang")
