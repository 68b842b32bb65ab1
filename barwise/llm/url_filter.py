"""URL filter: a short list of rules, and gradient-boosted trees for the rest.

The trees see only how a URL is built: lengths, depth, digits, entropy,
parameters, and how often URLs under the same suffix are unwanted. They learn
from URLs whose host names a well-known kind of unwanted site.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.staging import Staging
from barwise.sources.tables import read_table

#: (verdict, host and path). A rule fits its host with all subdomains, and the
#: paths that start with its own; the longest fitting rule decides.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))

#: Words in host names of unwanted sites: gambling, pharmacy, adult, tracking, spam.
UNWANTED_WORDS = ("casino", "bet", "bets", "poker", "pills", "pharma", "viagra", "adult", "porn", "xxx", "sex",
                  "ads", "adserver", "track", "tracker", "spam", "clickbait", "warez")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), ascii_uppercase, ascii_lowercase), F.regexp_extract(text, parts, 2)


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as ``struct<verdict, rule>``; null if none does."""
    fitting = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        site, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{site}") & path.startswith(slash + start)
        fitting.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fitting)


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)

    def add(total: Column, char: Column) -> Column:
        share = (size - F.length(F.replace(text, char, F.lit("")))) / size
        return total - share * F.log2(share)

    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), add)


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """What the trees see of a URL, apart from its suffix."""
    size = F.greatest(F.length(url), F.lit(1))
    return {
        "url_length": F.length(url).cast("double"), "host_length": F.length(host).cast("double"),
        "depth": _count(path, "/[^/]"), "host_parts": _count(host, "[^.]+"), "hyphens": _count(host, "-"),
        "digit_ratio": _count(url, "[0-9]") / size, "host_digits": _count(host, "[0-9]"),
        "parameters": _count(url, "[?&][^=&]+="), "escapes": _count(url, "%[0-9A-Fa-f]{2}"),
        "host_entropy": F.when(F.length(host) > 0, _entropy(host)).otherwise(0.0),
        "secure": url.startswith("https:").cast("double"),
    }


def judge_urls(pages: DataFrame, unwanted: Column, rules: tuple[tuple[str, str], ...] = RULES,
               max_training_rows: int = 200_000) -> DataFrame:
    """``pages`` with host, path, rule, score and verdict for ``url``; the score
    is the trees' probability that the URL is unwanted.

    ``unwanted`` labels the URLs to learn from: true, false, or null for those
    without a label. At most about ``max_training_rows`` of them, drawn at
    random, train the trees; suffix statistics cover all. A null URL counts as
    empty. If the labels hold only one kind, or none, every URL that no rule
    fits is allowed, with the score 0.
    """
    staging = Staging(pages.sparkSession, "urls")
    host, path = split_url(F.col("url"))
    given = pages.withColumns({"host": host, "path": path})
    url = F.coalesce("url", F.lit(""))
    suffix = F.substring_index("host", ".", -1)
    inputs = lexical_features(url, F.col("host"), F.col("path"))

    labelled = given.withColumn("_label", unwanted.cast("double"))
    suffixes = staging.write(labelled.groupBy(suffix.alias("_suffix")).agg(
        F.count("_label").alias("_urls"), F.coalesce(F.sum("_label"), F.lit(0.0)).alias("_bad")), "suffixes")
    total, bad = suffixes.agg(F.sum("_urls"), F.sum("_bad")).first()
    chosen = longest_rule(F.col("host"), F.col("path"), rules)
    judged = given.withColumns({"rule": chosen["rule"], "_verdict": chosen["verdict"]})
    if not bad or bad == total:
        return judged.withColumns({"score": F.lit(0.0), "verdict": F.coalesce("_verdict", F.lit("allow"))}).drop("_verdict")

    # Shares of small suffixes lean towards the overall one.
    stats = suffixes.select("_suffix", F.log1p("_urls").alias("_suffix_size"),
                            ((F.col("_bad") + 10 * bad / total) / (F.col("_urls") + 10)).alias("_suffix_share"))
    names = [f"_{name}" for name in inputs] + ["_suffix_size", "_suffix_share"]

    def prepared(df: DataFrame) -> DataFrame:
        df = df.withColumns({f"_{name}": value for name, value in inputs.items()})
        df = df.join(stats, suffix == F.col("_suffix"), "left").drop("_suffix")
        return VectorAssembler(inputCols=names, outputCol="_features").transform(df).drop(*names)

    sample = labelled.where("_label is not null").sample(min(1.0, max_training_rows / total), seed=5)
    sample = staging.write(prepared(sample.select("url", "host", "path", "_label")).select("_features", "_label"), "training")
    model = GBTClassifier(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                          maxDepth=4, maxIter=15, seed=5).fit(sample)
    model = model.setProbabilityCol("_probability").setRawPredictionCol("_raw")
    scored = model.transform(prepared(judged)).withColumn("score", vector_to_array("_probability")[1])
    verdict = F.coalesce("_verdict", F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
    return scored.withColumn("verdict", verdict).drop("_features", "_prediction", "_probability", "_raw", "_verdict")


def names_unwanted_site(url: Column) -> Column:
    """Whether a word of the host is on the list of unwanted kinds; null without a host."""
    host, _ = split_url(url)
    found = reduce(lambda a, b: a | b, (F.array_contains(F.split(host, "[.-]"), word) for word in UNWANTED_WORDS))
    return F.when(host != "", found)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block the URL of every page, with the rule that decided."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, names_unwanted_site(F.col("url"))).select("page_id", "host", "path", "rule", "verdict", "score")
