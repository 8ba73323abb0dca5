"""Personal data: candidate spans, judged by gradient-boosted trees.

Four kinds follow fixed formats: e-mail and IP addresses, card numbers with a
valid check digit, and international phone numbers.  Beyond these, generators
with a high recall propose every long number and every long token that holds a
digit.  Boosted trees judge the proposals by their format and by the words
before them, and a threshold per kind, calibrated on examples kept from
training, selects what to redact.

Matching restarts only where a run of characters begins or where the last match
ended, so long runs are read once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.sources.crm import read_table

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
NUMBER = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TOKEN = r"(?:\G|(?<![A-Za-z0-9_/+-]))[A-Za-z0-9_/+-]{16,}+"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"

# Kinds in the order in which spans with the same start are listed.
KINDS = ["email", "ip", "card", "phone", "account", "secret"]
LEAST_DIGITS = 7
# Characters before a span that the trees see.
CONTEXT = 24
SECRET_WORDS = r"token|secret|passw|pwd|key|credential|auth|bearer"
PERSON_WORDS = r"phone|tel|call|mobile|fax|account|card|iban|ssn|passport|konto|cuenta|compte"
OTHER_WORDS = r"commit|sha|md5|hash|isbn|version|build|page|population|time|revision|order|article"

EXAMPLES = 4000
TREES, DEPTH = 12, 3


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda a, b: a + b)


def running_total(lengths: Column) -> Column:
    """Inclusive running sums of an array, by blocks of 64 so that long arrays stay cheap."""

    def sums(steps: Column) -> Column:
        blocks = F.transform(
            F.sequence(F.lit(0), F.shiftright(F.size(steps), 6)), lambda b: _total(F.slice(steps, b * 64 + 1, F.lit(64)))
        )
        return _bound(
            blocks,
            lambda whole: F.transform(
                steps,
                lambda _, i: _total(F.slice(whole, F.lit(1), F.shiftright(i, 6)))
                + _total(F.slice(steps, F.shiftright(i, 6) * 64 + 1, i.bitwiseAND(F.lit(63)) + 1)),
            ),
        )

    return _bound(lengths, sums)


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap: ``start``, ``end``, ``text`` and what stands ``before``."""

    def placed(x: Column) -> Column:
        steps = F.transform(
            x["found"],
            lambda _, i: F.length(F.get(x["between"], i)) + F.coalesce(F.length(F.get(x["found"], i - 1)), F.lit(0)),
        )
        return F.zip_with(
            running_total(steps),
            F.arrays_zip(x["found"].alias("found"), F.slice(x["between"], F.lit(1), F.size(x["found"])).alias("between")),
            lambda start, m: F.struct(
                start.alias("start"),
                (start + F.length(m["found"])).alias("end"),
                m["found"].alias("text"),
                F.lower(F.substring(m["between"], -CONTEXT, CONTEXT)).alias("before"),
            ),
        )

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return _bound(F.struct(found.alias("found"), F.split(text, pattern, -1).alias("between")), placed)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others."""

    def doubled(i: Column) -> Column:
        d = F.substring(digits, -i - 1, F.lit(1)).cast("int") * (1 + i % 2)
        return F.when(d > 9, d - 9).otherwise(d)

    return _total(F.transform(F.sequence(F.lit(0), F.length(digits) - 1), doubled)) % 10 == 0


def _is_card(m: Column) -> Column:
    digits = _digits(m["text"])
    return F.length(digits).between(12, 19) & F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(F.lit(False))


def traits(m: Column) -> Column:
    """Format and context features of a proposed span."""
    count = lambda pattern: F.length(F.regexp_replace(m["text"], pattern, ""))
    before = lambda words: m["before"].rlike(rf"(?:{words})[^.\n]*$").cast("int")
    digits = _digits(m["text"])
    parts = [
        F.length(m["text"]),
        count("[^0-9]+"),
        count("[^A-Za-z]+"),
        count("[^A-Z]+"),
        count("[^ _/+-]+"),
        F.size(F.array_distinct(F.split(m["text"], ""))),
        F.when(F.length(digits).between(2, 40), luhn(digits)).otherwise(F.lit(False)).cast("int"),
        m["text"].rlike("^[0-9a-f]+$").cast("int"),
        m["before"].rlike(r"[=:]\s*[\"']?$").cast("int"),
        before(SECRET_WORDS),
        before(PERSON_WORDS),
        before(OTHER_WORDS),
    ]
    return F.array(*[p.cast("double") for p in parts])


def examples(spark: SparkSession, n: int = EXAMPLES) -> DataFrame:
    """Labelled example lines, made up from templates and random digits: ``kind``, ``text``, ``label``."""
    digits = lambda size, seed: F.lpad(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(10**size)).cast("string"), size, "0")
    hexes = lambda size: F.substring(F.sha1(F.col("id").cast("string")), 1, size)
    word = F.element_at(F.array(*map(F.lit, ["and", "the", "from", "einer", "les", "para", "was", "mit"])), (F.col("id") % 8 + 1).cast("int"))
    line = lambda *parts: F.concat_ws("", *[F.lit(p) if isinstance(p, str) else p for p in parts])
    made = [
        ("account", 1, line(word, " ", digits(16, 1), " ", word)),
        ("account", 1, line(word, " ", digits(4, 1), " ", digits(4, 2), " ", digits(4, 3), " ", digits(4, 4))),
        ("account", 1, line("card ", digits(4, 1), "-", digits(4, 2), "-", digits(4, 3), "-", digits(4, 4))),
        ("account", 1, line("call ", digits(3, 1), "-", digits(3, 2), "-", digits(4, 3), " ", word)),
        ("account", 1, line("account ", digits(10, 1), " ", word)),
        ("account", 0, line("population of ", digits(7, 1), " ", word)),
        ("account", 0, line("on 20", digits(2, 1), "-", digits(2, 2), "-", digits(2, 3), " ", word)),
        ("account", 0, line("isbn 978", digits(10, 1), " ", word)),
        ("account", 0, line("timestamp ", digits(13, 1), " ", word)),
        ("account", 0, line(word, " ", digits(8, 1), " ", word)),
        ("account", 0, line("build ", digits(9, 1), " ", word)),
        ("secret", 1, line('token = "', hexes(40), '" ', word)),
        ("secret", 1, line("password: ", F.initcap(hexes(20)), " ", word)),
        ("secret", 1, line("api_key=", F.substring(F.base64(F.encode(hexes(40), "utf-8")), 1, 32), " ", word)),
        ("secret", 1, line("secret ", hexes(32), " ", word)),
        ("secret", 0, line("commit ", hexes(40), " ", word)),
        ("secret", 0, line("md5 hash ", hexes(32), " ", word)),
        ("secret", 0, line("see chapter_", digits(2, 1), "/some_longer_file_name ", word)),
        ("secret", 0, line(word, " well-known-20", digits(2, 1), "-edition ", word)),
        ("secret", 0, line(word, " /articles/archive/", digits(4, 1), "/", digits(2, 2), " ", word)),
    ]
    rows = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(y).alias("label"), x.alias("text")) for k, y, x in made])
    return spark.range(n).select("id", F.get(rows, (F.col("id") % len(made)).cast("int")).alias("row")).select("id", "row.*")


def _proposed(text: Column, kind: str) -> Column:
    if kind == "account":
        return F.filter(matches(text, NUMBER), lambda m: F.length(_digits(m["text"])) >= LEAST_DIGITS)
    return F.filter(matches(text, TOKEN), lambda m: m["text"].rlike("[0-9]") & m["text"].rlike("[A-Za-z]"))


def _tree(node, x: Column) -> Column:
    """A regression tree as nested conditions on the array ``x``."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    below = F.get(x, F.lit(split.featureIndex())) <= float(split.threshold())
    return F.when(below, _tree(node.leftChild(), x)).otherwise(_tree(node.rightChild(), x))


def _margin(model: GBTClassificationModel, x: Column) -> Column:
    """Weighted sum of all trees; above 0 the span is more likely personal."""
    found = F.lit(0.0)
    for weight, tree in zip(model.treeWeights, model.trees, strict=True):
        found = found + _tree(tree._call_java("rootNode"), x) * weight
    return found


def learn_spans(spark: SparkSession) -> tuple[GBTClassificationModel, dict[str, float]]:
    """Boosted trees, and per kind the least margin of a span to redact.

    The threshold lies halfway between the mean margins of personal and other
    examples, taken from the quarter of examples that training does not see.
    """
    made = examples(spark)
    spans = F.when(F.col("kind") == "account", _proposed(F.col("text"), "account")).otherwise(_proposed(F.col("text"), "secret"))
    rows = made.withColumn("m", F.explode(spans)).select("id", "kind", F.col("label").cast("double").alias("label"), traits(F.col("m")).alias("x"))
    rows = rows.withColumn("features", array_to_vector("x"))
    kept = F.pmod(F.xxhash64("id"), F.lit(4)) == 0
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7).fit(rows.filter(~kept))
    margins = model.transform(rows.filter(kept)).select("kind", "label", vector_to_array("rawPrediction")[1].alias("margin"))
    means = {(r["kind"], r["label"]): r["m"] for r in margins.groupBy("kind", "label").agg(F.avg("margin").alias("m")).collect()}
    return model, {k: (means[k, 0.0] + means[k, 1.0]) / 2 for k in ("account", "secret")}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the array column ``_spans`` (a column of that name is replaced) in place order: ``start``, ``rank`` (place in ``KINDS``) and ``end``.

    ``docs`` needs ``text``.  Offsets are characters, the end exclusive.  Null
    texts have no spans; repeated rows get equal ones.
    """
    model, least = learn_spans(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    none = F.filter(matches(F.lit(""), NUMBER), lambda _: F.lit(False))
    only = lambda test, found: F.when(test, found).otherwise(none)
    digit = text.rlike("[0-9]")
    span = lambda rank: lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "_spans"]).alias("_kept"), text.alias("text")).withColumns(
        {
            "_email": only(text.contains("@"), matches(text, EMAIL)),
            "_ip": only(digit, F.filter(matches(text, IP), lambda m: m["text"].rlike(IP_PARTS))),
            "_number": only(digit, _proposed(text, "account")),
            "_phone": only(
                text.contains("+"), F.filter(matches(text, PHONE), lambda m: F.length(_digits(m["text"])).between(9, 15))
            ),
            "_token": only(digit, _proposed(text, "secret")),
        }
    )
    rows = rows.withColumn("_card", F.filter("_number", _is_card))
    base = ["_email", "_ip", "_card", "_phone"]
    rows = rows.withColumn("_base", F.concat(*[F.transform(c, span(i)) for i, c in enumerate(base)]))

    def chosen(column: str, kind: str, taken: Column) -> Column:
        apart = lambda m: ~F.exists(taken, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))
        judged = lambda m: _bound(traits(m), lambda x: _margin(model, x)) > least[kind]
        return F.transform(F.filter(F.filter(column, apart), judged), span(KINDS.index(kind)))

    rows = rows.withColumn("_more", F.concat("_base", chosen("_token", "secret", none)))
    rows = rows.withColumn("_spans", F.sort_array(F.concat("_more", chosen("_number", "account", F.col("_more")))))
    return rows.select("_kept.*", "_spans")


def _listed(spans: Column) -> Column:
    """Spans as text: kind, start and end, comma-joined."""
    kind = lambda s: F.get(F.array(*map(F.lit, KINDS)), s["rank"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as in ``[email]``."""
    rows = docs.select(F.struct("*").alias("_row"), "text")
    kind = lambda s: F.get(F.array(*[F.lit(f"[{k}]") for k in KINDS]), s["rank"])
    rows = find_personal_data(rows).withColumn("_spans", F.when(F.size("_spans") > 0, F.col("_spans")))
    spans = F.col("_spans")
    # Where the text goes on after the spans before this one, which may overlap.
    done = lambda i: F.coalesce(F.array_max(F.slice(F.col("_spans.end"), F.lit(1), i)), F.lit(0))
    part = lambda s, i: _bound(
        done(i),
        lambda at: F.when(s["start"] >= at, F.concat(F.substring("text", at + 1, s["start"] - at), kind(s))).otherwise(""),
    )
    size = F.length("text")
    rest = F.substring(F.col("text"), F.array_max("_spans.end") + 1, size)
    clean = F.when(spans.isNull(), F.col("text")).otherwise(F.concat(F.array_join(F.transform(spans, part), ""), rest))
    return rows.select(*[clean.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs)
    count = lambda kind: F.size(F.filter("_spans", lambda s: s["rank"] == KINDS.index(kind))).cast("long")
    base = F.filter("_spans", lambda s: s["rank"] < 4)
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("_spans")).alias("spans"),
    )
