"""Which URLs to crawl: listed rules first, boosted trees for the rest."""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("length", "host_length", "depth", "labels", "digits", "hyphens", "entropy", "parameters", "suffix_blocked", "suffix_seen")
TRAINING_PARTS = 8  # of the bounded sample


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path; both empty without ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, f"(?s)^.*?://{pattern}", 1), F.lit(""))
    return F.translate(part("([^/?#]*)"), string.ascii_uppercase, string.ascii_lowercase), part("[^/?#]*([^?#]*)")


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (a host and the start of a path) that fits the URL, else null."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, rest = rule.partition("/")
        found.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def entropy(text: Column) -> Column:
    """Bits per character."""
    letters, size = F.split(text, ""), F.greatest(F.length(text), F.lit(1))
    share = lambda c: F.size(F.filter(letters, lambda x: x == c)) / size
    return F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda sum, c: sum - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))


def lexical(urls: DataFrame, suffixes: DataFrame, own: Column) -> DataFrame:
    """``urls`` (url, host, path) with ``features``: how each URL is written, and what is known of its top-level domain.

    ``suffixes`` counts the examples of each domain and the blocked ones among
    them; ``own`` is what a URL has itself added to these, null if nothing, and doesn't count for it.
    """
    count = lambda pattern: F.regexp_count("url", F.lit(pattern)).cast("double")
    others = F.coalesce("seen", F.lit(0)) - F.when(own.isNotNull(), 1).otherwise(0)
    blocked = F.coalesce("seen_blocked", F.lit(0.0)) - F.coalesce(own, F.lit(0.0))
    featured = urls.withColumn("suffix", F.substring_index("host", ".", -1)).join(suffixes, "suffix", "left").withColumns({
        "length": F.length("url").cast("double"), "host_length": F.length("host").cast("double"), "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "labels": F.regexp_count("host", F.lit("[.]")).cast("double"), "digits": count("[0-9]") / F.greatest(F.length("url"), F.lit(1)), "hyphens": count("-"),
        "entropy": entropy(F.col("url")), "parameters": count("[?&][^=&#]+="), "suffix_blocked": (blocked + 1) / (others + 2), "suffix_seen": F.log1p(others),
    })
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(featured)


def filter_urls(pages: DataFrame, rules: dict[str, str], examples: DataFrame | None = None, sample: int = 20_000, trees: int = 10) -> DataFrame:
    """A verdict for every URL: allow or block.

    ``rules`` maps a host and the start of a path, such as ``example.com/de/``,
    to a verdict.  It holds for the host and all its subdomains; the longest
    matching rule wins.  Gradient-boosted trees judge the other URLs by how they
    are written.  They learn from ``examples``, labelled URLs (url, and blocked as 0 or 1), of which
    at most ``sample`` are used, drawn by a hash of the URL; rows with a null are ignored.
    With examples of one kind, all other URLs get its verdict; without any, they
    are allowed.

    Returns page_id, host, path, rule and verdict, one row for each row of
    ``pages``.  Null URLs, and those without ``://``, have an empty host and path.
    """
    def parse(urls: DataFrame, *others: str) -> DataFrame:
        host, path = host_and_path(F.col("url"))
        return urls.select(*others, F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path"))

    parsed = parse(pages, "page_id")
    verdicts = F.create_map(*(F.lit(x) for item in rules.items() for x in item)) if rules else F.create_map().cast("map<string,string>")
    parsed = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("ruled", verdicts[F.col("rule")])
    guess = F.lit("allow")
    if examples is not None:
        known = examples.where("url is not null and blocked is not null").select("url", F.col("blocked").cast("double").alias("label"))
        known = parse(known.orderBy(F.xxhash64("url"), "url", "label").limit(sample), "label")
        suffixes = known.groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(F.count("*").alias("seen"), F.sum("label").alias("seen_blocked"))
        known = lexical(known, suffixes, F.col("label")).select("features", "label").repartition(TRAINING_PARTS)
        counts = known.agg(F.count("*").alias("n"), F.avg("label").alias("share")).first()
        if counts.n and 0 < counts.share < 1:
            model = GBTClassifier(maxIter=trees, maxDepth=4, seed=7).fit(known)
            parsed = model.setProbabilityCol("").setRawPredictionCol("").transform(lexical(parsed, suffixes, F.lit(None).cast("double")))
            guess = F.when(F.col("prediction") == 1, "block").otherwise("allow")
        elif counts.n:
            guess = F.lit("block" if counts.share else "allow")
    return parsed.select("page_id", "host", "path", "rule", F.coalesce("ruled", guess).alias("verdict"))
