"""Allow or block pages by their url: fixed rules first, then gradient-boosted trees.

The trees see how a url is built: its length, depth, share of digits, entropy, and numbers of parameters,
labels and hyphens. They also see how often labelled urls under the same domain were bad, and how often
labelled hosts with one of its words were. They are trained from labelled urls. Everything is built-in
functions and Spark's own trees.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewline.llm.texts import sample_by_label
from crewline.session import written

FEATURES = ("length", "depth", "digits", "entropy", "parameters", "labels", "hyphens", "word_bad", "domain_bad", "domain_seen")
#: Second-level labels under which a country's registry sells names, as in ``co.uk``.
REGISTRY_LABELS = "ac|co|com|edu|go|gob|gov|gv|ne|net|or|org"
#: A domain or a word says something only if this many labelled urls or hosts have it. A rarer one would only repeat
#: its own label, and a new one would be like none of them.
LEAST_SEEN = 3


class UrlRule(NamedTuple):
    """``verdict`` for urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    """Trees and the labelled urls' statistics by domain and by word; ``trees`` is None if all labels were equal."""

    trees: GBTClassificationModel | None
    domains: DataFrame
    words: DataFrame
    usual: float


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to a slash, question mark or number sign; A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str) -> Column:
    """What follows the host up to a question mark or number sign."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def url_domain(url: str) -> Column:
    """The last two labels of the host, or three where the last two are a registry's, as in ``co.uk``."""
    host = url_host(url)
    return F.when(host.rlike(rf"\.({REGISTRY_LABELS})\.[a-z]{{2}}$"), F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def host_words(host: Column) -> Column:
    """The words of a host before its last dot. Of longer ones the first and last six letters count."""
    words = F.filter(F.split(F.regexp_replace(host, r"\.[^.]*$", ""), "[^a-z]+"), lambda w: F.length(w) > 2)
    return F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(F.substring(w, 1, 6), F.right(w, F.lit(6))))))


def worst_words(hosts: DataFrame, words: DataFrame) -> DataFrame:
    """``of_host, word_bad``: the share of bad hosts for the worst known word of each distinct host in column ``host``."""
    named = hosts.select("host").distinct().select("host", F.explode(host_words(F.col("host"))).alias("word"))
    return named.join(words, "word").groupBy(F.col("host").alias("of_host")).agg(F.max("word_bad").alias("word_bad"))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null if none does."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name, verdict = F.when(fits, rule.host + rule.path).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def occurrences(text: Column, characters: str) -> Column:
    """How many characters of ``text`` the regular expression class ``characters`` holds."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]", ""))


def with_features(urls: DataFrame, url: str) -> DataFrame:
    """``urls`` with the struct ``lexical``: its ``domain``, its ``host``, and all features that need no statistics."""
    text, host = F.coalesce(url, F.lit("")), url_host(url)
    size = F.length(host)
    share = lambda c: (size - F.length(F.replace(host, c, F.lit("")))) / size
    entropy = F.aggregate(F.array_distinct(F.split(host, "")), F.lit(0.0),
                          lambda total, c: total - F.when(c != "", share(c) * F.log2(share(c))).otherwise(0.0))
    values = {"length": F.length(text), "depth": occurrences(url_path(url), "/"),
              "digits": occurrences(text, "0-9") / F.greatest(F.length(text), F.lit(1)), "entropy": entropy,
              "parameters": F.when(text.contains("?"), occurrences(text, "&") + 1).otherwise(0),
              "labels": occurrences(host, "."), "hyphens": occurrences(host, "-")}
    return urls.withColumn("lexical", F.struct(url_domain(url).alias("domain"), host.alias("host"),
                                               *[F.coalesce(v.cast("double"), F.lit(0.0)).alias(k) for k, v in values.items()]))


def as_vectors(rows: DataFrame, domains: DataFrame, words: DataFrame, usual: float) -> DataFrame:
    """``rows`` with ``url_vector``. ``domains`` has one row per domain of all labelled urls, which can be many."""
    # Written, so that the rows of a host with very many pages can be split when they are joined.
    worst = written(worst_words(rows.select("lexical.host"), words), "url-hosts")
    known = (rows.join(domains, F.col("lexical.domain") == domains.of_domain, "left")
             .join(worst, F.col("lexical.host") == worst.of_host, "left"))
    columns = [F.coalesce(F.col(name) if name.startswith(("domain", "word")) else F.col(f"lexical.{name}"),
                          F.lit(usual if name == "domain_bad" else 0.0)).alias(f"url feature {name}") for name in FEATURES]
    full = known.select(*[rows[c] for c in rows.columns], *columns)
    assembler = VectorAssembler(inputCols=[f"url feature {n}" for n in FEATURES], outputCol="url_vector")
    return assembler.transform(full).select(*rows.columns, "url_vector")


def train_url_model(labelled: DataFrame, url: str = "url", bad: str = "bad", most_rows: int = 20_000, trees: int = 20,
                    depth: int = 4, smoothing: float = 20.0) -> UrlModel:
    """Statistics by domain and word over all distinct labelled urls, and trees trained from at most ``most_rows`` random ones.

    ``bad`` is a boolean; rows without it are ignored. Bad and good urls are drawn separately, and weigh the
    same in total.
    """
    known = labelled.where(F.col(bad).isNotNull()).select(F.col(url).alias("url"), F.col(bad).cast("double").alias("bad"))
    rows = written(known.distinct(), "labelled-urls")
    counts = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("bad"), F.lit(0.0)).alias("bad")).first()
    usual = counts["bad"] / max(counts["n"], 1)
    domains = written(rows.groupBy(url_domain("url").alias("of_domain")).agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
                      .where(F.col("n") >= LEAST_SEEN)
                      .select("of_domain", ((F.col("bad") + smoothing * usual) / (F.col("n") + smoothing)).alias("domain_bad"),
                              F.log1p(F.col("n").cast("double")).alias("domain_seen")), "url-domains")
    hosts = rows.groupBy(url_host("url").alias("host")).agg(F.avg("bad").alias("bad"))
    words = written(hosts.select("bad", F.explode(host_words(F.col("host"))).alias("word")).groupBy("word")
                    .agg(F.avg("bad").alias("word_bad"), F.count("*").alias("hosts")).where(F.col("hosts") >= LEAST_SEEN)
                    .select("word", "word_bad"), "url-words")
    fitted = None
    if 0 < usual < 1:
        sample = with_features(sample_by_label(rows, "bad", most_rows), "url").cache()
        drawn = sample.agg(F.avg("bad")).first()[0]
        weight = F.when(F.col("bad") == 1, 0.5 / drawn).otherwise(0.5 / (1 - drawn))
        trainer = GBTClassifier(featuresCol="url_vector", labelCol="bad", weightCol="weight", maxIter=trees, maxDepth=depth,
                                seed=7)
        fitted = trainer.fit(as_vectors(sample.withColumn("weight", weight), domains, words, usual))
    return UrlModel(fitted, domains, words, usual)


def judge_urls(pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = (), url: str = "url",
               carry: Sequence[str] = ("page_id",)) -> DataFrame:
    """The ``carry`` columns with ``host``, ``path``, the ``rule`` that fits, and the ``verdict``, allow or block.

    Where no rule fits, the trees decide. A null url, or one without ``://``, has an empty host and path
    and is judged like any other. Every row gives one row.
    """
    rows = pages.select(*carry, F.col(url).alias("url to judge"))
    if model.trees is None:
        judged = rows.withColumn("prediction", F.lit(float(model.usual > 0.5)))
    else:
        judged = model.trees.transform(as_vectors(with_features(rows, "url to judge"), model.domains, model.words, model.usual))
    host, path = url_host("url to judge"), url_path("url to judge")
    judged = judged.select(*carry, host.alias("host"), path.alias("path"), "prediction")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select(*carry, "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"))
