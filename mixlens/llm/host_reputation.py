"""URL filter with empirical-Bayes host reputation.

Every host earns its reputation by the texts of its pages: those that pass the
quality rules are good outcomes, the others bad ones.  A host's share of good
pages is shrunk towards that of its registered domain, the domain's towards
that of its suffix, and the suffix's towards the overall share.  How strongly
follows from the data: the more the members of a level differ beyond chance,
the weaker the prior that their parent sets (method of moments for the
beta-binomial).  A page is blocked when even the upper bound of its host's
posterior share is too low.  Explicit URL rules override this for the pages that
they fit, and say nothing about other pages.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.llm import quality_rules
from mixlens.llm.storage import stored
from mixlens.sources.crm import read_table

# Host and start of the path; the longest rule that fits a page decides.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
# Suffixes of two labels under which domains are registered; all others have one.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "com.br", "co.jp", "co.nz")

MIN_GOOD_SHARE = 0.5
DEVIATIONS = 1.64
# Least strength of a prior, in pages.
WEAKEST = 1.0

# Parts of a page that are not its text; headings often repeat its first words.
ASIDE = r"(?is)<!--.*?-->|<(head|script|style|nav|header|footer|aside|h[1-6])\b.*?</\1\s*>"
# "&" comes last, so that nothing is decoded twice.
ENTITIES = {"&nbsp;": " ", "&quot;": '"', "&lt;": "<", "&gt;": ">", "&amp;": "&"}

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or text without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def page_text(html: Column) -> Column:
    """Running text of a page, without markup, menus and headings."""
    text = F.regexp_replace(F.regexp_replace(html, ASIDE, " "), r"<[^>]*>", " ")
    for entity, char in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def page_language(html: Column) -> Column:
    """Language that the page declares, without its region; empty if it declares none."""
    return F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)""", 1))


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _levels(host: Column) -> dict[str, Column]:
    """Suffix and registered domain of a host, a port left aside."""
    labels = F.split(F.regexp_replace(host, r":[0-9]*$", ""), r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - (n - 1), F.lit(1)), n), ".")
    long = last(2).isin(*LONG_SUFFIXES)
    return {"suffix": F.when(long, last(2)).otherwise(last(1)), "domain": F.when(long, last(3)).otherwise(last(2))}


def _shrunk(level: DataFrame) -> DataFrame:
    """``level`` (good, n, parent, parent_weight) with the posterior ``share`` and its ``weight`` in pages.

    Between members with true shares that differ, n * (share - parent)^2 has
    the mean v * (1 + (n - 1) * r), where v = parent * (1 - parent); r gives
    the prior's strength.  A few members cannot prove a strong prior, so it is
    worth one page for each at most; nor is it surer than the parent's share.
    """
    v = F.col("parent") * (1 - F.col("parent"))
    spread, even, more, members = (
        level.filter("n > 0")
        .agg(
            F.sum(F.pow(F.col("good") - F.col("n") * F.col("parent"), 2) / F.col("n")),
            F.sum(v),
            F.sum(v * (F.col("n") - 1)),
            F.count("*"),
        )
        .first()
    )
    r = (spread - even) / more if more else 0.0
    strongest = max(float(members), WEAKEST)
    strength = min(max(1 / r - 1, WEAKEST), strongest) if r > 0 else strongest
    share = (F.col("good") + strength * F.col("parent")) / (F.col("n") + strength)
    weight = F.col("n") + 1 / (1 / F.lit(strength) + 1 / F.col("parent_weight"))
    return level.withColumns({"share": share, "weight": weight})


def host_reputation(pages: DataFrame) -> DataFrame:
    """Posterior share of good pages per host, from ``pages`` of ``host`` and ``good`` (1, 0 or null for unknown).

    Returns ``host``, ``n_labelled``, ``good_share`` and ``upper_share``.
    """
    hosts = pages.groupBy("host").agg(F.sum(F.coalesce("good", F.lit(0))).alias("good"), F.count("good").alias("n"))
    hosts = stored(hosts.withColumns(_levels(F.col("host"))), "host-counts")
    sums = [F.sum("good").alias("good"), F.sum("n").alias("n")]
    good, n = hosts.agg(*sums).first()
    above = [F.col("share").alias("parent"), F.col("weight").alias("parent_weight")]
    total = {"parent": F.lit(((good or 0) + 1) / ((n or 0) + 2)), "parent_weight": F.lit((n or 0) + 2.0)}
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*sums).withColumns(total)).select("suffix", *above)
    domains = hosts.groupBy("suffix", "domain").agg(*sums).join(suffixes, "suffix")
    domains = _shrunk(domains).select("domain", *above)
    ranked = _shrunk(hosts.join(domains, "domain"))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return ranked.select(
        "host",
        F.col("n").alias("n_labelled"),
        F.col("share").alias("good_share"),
        F.least(F.col("share") + DEVIATIONS * deviation, F.lit(1.0)).alias("upper_share"),
    )


def judge_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, min_good_share: float = MIN_GOOD_SHARE) -> DataFrame:
    """Allow or block every page by its URL.

    ``pages`` needs ``page_id`` and ``url``, and ``html`` for reputations; a page
    whose ``html`` is null or missing is no outcome.  Other columns are ignored.
    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``
    (null where none fits), ``verdict``, and the host's reputation.  Null or
    malformed URLs have an empty host and share its reputation.  Repeated rows
    count as often as they occur.  Without any outcome all shares are one half.
    """
    host, path = url_parts(F.col("url"))
    html = F.col("html").cast("string") if "html" in pages.columns else F.lit(None).cast("string")
    texts = {"text": page_text(html), "lang": page_language(html), "known": html.isNotNull()}
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), *[c.alias(name) for name, c in texts.items()])
    parts = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    said = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        said = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(said)
    parts = quality_rules.judged(parts.withColumn("said", said))
    reputation = host_reputation(parts.select("host", F.when(F.col("known"), F.col("kept").cast("long")).alias("good")))
    earned = F.when(F.col("upper_share") < min_good_share, F.lit("block")).otherwise(F.lit("allow"))
    return parts.select("page_id", "host", "path", "rule", "said").join(reputation, "host").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("said", earned).alias("verdict"),
        "n_labelled",
        "good_share",
        "upper_share",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page in ``pages``."""
    return judge_urls(read_table(spark, data_dir, "pages"))
