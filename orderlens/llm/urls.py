"""Judge URLs by allow and block rules and, where none fits, by boosted trees.

The trees see lexical features only: lengths, path depth, digit share,
character entropy, parameter counts and how often whole hosts under the same
suffix are blocked.  They are trained on URLs whose verdict is known.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import ascii_lower, let, read_corpus, set_aside
from orderlens.operators.skew import frequent_keys, lookup_join
from orderlens.session import materialize

#: Most different URLs of each label that the trees are fitted on; the first by hash are taken.
TRAINING_LIMIT = 10_000
#: Host and path that a rule fits, with its verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
FEATURES = ["url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_share", "entropy", "parameters", "suffix_share"]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is ``host`` or a parent domain and whose path starts ``path``; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Bits per character of the distribution of characters."""

    def bits(chars: Column) -> Column:
        counts = F.transform(F.array_distinct(chars), lambda c: F.size(F.filter(chars, lambda x: x == c)).cast("double"))
        return F.aggregate(counts, F.lit(0.0), lambda total, n: total - n / F.size(chars) * F.log2(n / F.size(chars)))

    return let(F.split(text, ""), bits)


def with_features(urls: DataFrame) -> DataFrame:
    """Add the lexical features of ``url``, ``host`` and ``path`` but for the suffix statistics, and ``suffix``."""
    url = F.coalesce("url", F.lit(""))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return urls.withColumns({
        "url_length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"),
        "host_depth": count(F.col("host"), r"\."),
        "path_depth": count(F.col("path"), "/"),
        "digit_share": count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
        "entropy": entropy(F.concat("host", "path")),
        "parameters": count(url, "[?&][^=&#]*="),
        "suffix": F.substring_index("host", ".", -2),
    })


def with_suffix_shares(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``suffix_share``: the share of blocked URLs among all ``labelled`` ones of the same suffix, drawn towards one half."""
    counts = labelled.groupBy(F.substring_index("host", ".", -2).alias("suffix"))
    shares = counts.agg(((F.sum("label") + 1) / (F.count("label") + 2)).alias("suffix_share"))
    joined = lookup_join(urls, shares, "suffix", "left", frequent_keys(urls, "suffix"), ["url"])
    return joined.withColumn("suffix_share", F.coalesce("suffix_share", F.lit(0.5)))


def classify_urls(urls: DataFrame, labelled: DataFrame, hosts: DataFrame | None = None) -> DataFrame:
    """Add ``blocked``, the probability that a URL is to be blocked.

    All tables have ``url``, ``host`` and ``path``; ``labelled`` and ``hosts``
    also ``label``, 1 for URLs to block and 0 for others.  ``hosts`` are the
    labelled URLs whose label holds for all of their host, by default all; the
    suffix statistics count every one of them.  With labels of one kind only,
    that label is the answer; without labels nothing is blocked.
    """
    hosts = labelled if hosts is None else hosts
    different = labelled.select("url", "host", "path", "label").distinct()
    first = lambda label: different.where(F.col("label") == label).orderBy(F.xxhash64("url"), "url").limit(TRAINING_LIMIT)
    known = materialize(with_suffix_shares(with_features(first(0).union(first(1))), hosts))
    kinds = [row.label for row in known.select("label").distinct().collect()]
    if len(kinds) < 2:
        return urls.withColumn("blocked", F.lit(float(*kinds or [0])))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxDepth=4, maxIter=15, stepSize=0.3, seed=42).fit(assembler.transform(known))
    judged = trees.transform(assembler.transform(with_suffix_shares(with_features(urls), hosts)))
    return judged.withColumn("blocked", vector_to_array("probability")[1]).select(*urls.columns, "blocked")


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked`` to pages with a ``url``, in place of columns so named.

    URLs that a rule fits take its verdict and are what the trees learn from;
    the trees judge the others.  A rule for a path says nothing about the rest
    of its host, so only rules for all paths enter the statistics of hosts.
    Null URLs and those without ``://`` have an empty host and path.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    verdicts = F.create_map(*[F.lit(x) for item in rules.items() for x in item])
    split = set_aside(pages, "url").withColumns({"host": host, "path": path}).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    split = materialize(split)
    labelled = split.where("rule IS NOT NULL").select("url", "host", "path", "rule", (verdicts[F.col("rule")] == "block").cast("double").alias("label"))
    judged = classify_urls(split, labelled, labelled.where(F.col("rule").endswith("/") & (F.regexp_count("rule", F.lit("/")) == 1)))
    learned = F.when(F.col("blocked") > 0.5, "block").otherwise("allow")
    added = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("rule"), "verdict": F.coalesce(verdicts[F.col("rule")], learned), "blocked": F.col("blocked")}
    kept = [F.col("url") if c == "url" else F.col(f"__rest.`{c}`").alias(c) for c in pages.columns if c not in added]
    return judged.select(*kept, *[column.alias(name) for name, column in added.items()])


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "blocked")
