"""URL filter: rules on host and path, and gradient-boosted trees on lexical features where no rule fits.

Everything is a column expression or a Spark ML stage, so no URL leaves the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.sources.workspace import new_folder

MAX_TRAINING_URLS = 20_000
"""Bound on the labelled URLs that the trees are trained on, drawn by a hash of the URL."""

MIN_BLOCK_CHANCE = 0.7
"""URLs without a rule are blocked from this chance on; where the trees are unsure, the page stays."""

FEATURES = ("url_length", "depth", "digit_ratio", "entropy", "n_parameters", "n_labels", "longest_label", "suffix_size", "suffix_length")

LIST_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
"""Verdicts of the maintained list, by host and path."""


def url_part(url: Column, part: int) -> Column:
    """The host (1, A-Z in lower case) or the path (2) of a URL; empty without `://`."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)([^?#]*)", part)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz") if part == 1 else found


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path starts the URL's; else null."""
    choices = []
    for rule in sorted(rules, key=lambda x: (-len(x), x)):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)
        choices.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*choices, F.lit(None).cast("string"))


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    count = lambda c: F.length(text) - F.length(F.replace(text, c, F.lit("")))
    logs = F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda total, c: total + F.when(count(c) > 0, count(c) * F.log2(count(c).cast("double"))).otherwise(0.0))
    return F.when(F.length(text) > 0, F.log2(F.length(text).cast("double")) - logs / F.length(text)).otherwise(0.0)


def with_lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features that need the URL alone; `urls` has url, host and path."""
    url = F.coalesce("url", F.lit(""))
    labels = F.split("host", r"\.")
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return urls.withColumns({
        "suffix": F.element_at(labels, -1),
        "url_length": F.length(url).cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda x: x != "")).cast("double"),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(F.concat("host", "path")),
        "n_parameters": F.size(F.filter(F.split(query, "&"), lambda x: x != "")).cast("double"),
        "n_labels": F.size(labels).cast("double"),
        "longest_label": F.array_max(F.transform(labels, F.length)).cast("double"),
    })


def labelled_features(urls: DataFrame, rules: dict[str, str], labels: dict[str, int]) -> DataFrame:
    """Each URL's row, host, path, rule, label by its rule (`listed`, null without one) and features."""
    names = [c for c in urls.columns if c not in {"host", "path", "rule", "verdict", "chance"}]
    rows = urls.select(F.struct(*names).alias("row"), "url").withColumns({"host": url_part(F.col("url"), 1), "path": url_part(F.col("url"), 2)})
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    rows = with_lexical_features(rows.withColumn("listed", F.coalesce(*[F.when(F.col("rule") == rule, labels[v]) for rule, v in rules.items()]).cast("double")))
    suffixes = rows.groupBy("suffix").agg(F.round(F.log10(F.count("*").cast("double"))).alias("suffix_size"))
    return rows.join(suffixes, "suffix").withColumn("suffix_length", F.length("suffix").cast("double"))


def judge_urls(urls: DataFrame, rules: dict[str, str], labels: dict[str, int] = {"allow": 0, "block": 1}) -> DataFrame:
    """Add host, path, rule, verdict and chance (of a block) to every row of `urls`, which has a column url; old columns of these names give way.

    The rules label the URLs they fit, and trees trained on a bounded sample of those judge the rest. Suffix statistics are
    the order of magnitude of URLs with the same last host label, and its length. They say nothing about the suffix's labels: rules
    often name a whole suffix, and its other URLs would only repeat their verdict. If the
    rules fit URLs of one verdict only, or none, there is nothing to learn and the rest is allowed. Null URLs have an
    empty host and path and are judged like any other.
    """
    rows = labelled_features(urls, rules, labels)
    listed = rows.where("listed is not null").select("url", "listed", *FEATURES)
    folder = new_folder(urls.sparkSession, "labelled-urls")
    listed.orderBy(F.xxhash64("url"), "url").limit(MAX_TRAINING_URLS).write.parquet(folder)
    examples = urls.sparkSession.read.parquet(folder)  # training passes over them many times
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    if examples.agg(F.count_distinct("listed")).first()[0] < 2:
        judged = rows.withColumn("chance", F.lit(0.0))
    else:
        model = GBTClassifier(labelCol="listed", maxIter=10, maxDepth=4, seed=5).fit(assembler.transform(examples).select("features", "listed"))
        judged = model.transform(assembler.transform(rows)).withColumn("chance", vector_to_array("probability")[1])
    verdict = F.coalesce(*[F.when(F.col("rule") == rule, v) for rule, v in rules.items()], F.when(F.col("chance") >= MIN_BLOCK_CHANCE, "block").otherwise("allow"))
    return judged.select("row.*", "host", "path", "rule", verdict.alias("verdict"), "chance")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, LIST_RULES).select("page_id", "host", "path", "rule", "verdict", "chance")
