"""URL filters: explicit rules first, then logistic regression on hashed character n-grams.

With a list of rules, classification is a single Spark SQL projection, so hot hosts cause no skew.
Larger blocklists are passed as a DataFrame and joined to the distinct (host, path) pairs.
"""

import math
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm import logistic
from larder.llm.expressions import constant, let
from larder.llm.sampling import bounded_sample
from larder.operators.joins import join_lookup
from larder.sources.folders import materialized, scratch_scope

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit("")))


def path_of(url: Column | str) -> Column:
    """Extract the path, from the end of the host to ``?``, ``#`` or the end of the URL."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression URL classifier whose positive class (1) is "block"."""

    regression: logistic.HashedLogistic

    def probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        margins = self.regression.margins(_hash_char_ngrams(host, path))
        return let(margins, lambda logits: 1 / (1 + F.exp(logits[0] - logits[1])))

    def judge(
        self,
        pages_df: DataFrame,
        rules: Sequence[Rule] | DataFrame = (),
        threshold: float = 0.5,
    ) -> DataFrame:
        """Classify each URL, adding or replacing ``host, path, score, rule, verdict``.

        The longest matching rule takes precedence; ties prefer the longer host, then "block". If
        no rule matches, ``rule`` is null and URLs scoring above the threshold are blocked. A URL
        that is null or has no ``://`` gets an empty host and path. URLs are never truncated.

        A rules DataFrame has columns ``verdict, host, path`` and may be of any size. Its hosts are
        lowercased, a null path matches every path, and rows with a null host are ignored.
        """
        host, path = F.col("host"), F.col("path")
        parsed_df = pages_df.withColumns(
            {"host": extract_host("url"), "path": path_of("url")}
        )
        scored_df = parsed_df.withColumn("score", self.probability(host, path))
        if isinstance(rules, DataFrame):
            with_rule_df = _join_matching_rule(scored_df, rules)
        else:
            with_rule_df = scored_df.withColumn(
                "rule", _best_matching_rule(rules, host, path)
            )
        model_verdict = F.when(F.col("score") > threshold, BLOCK).otherwise(ALLOW)
        classified_df = with_rule_df.withColumn(
            "verdict", F.coalesce("rule.verdict", model_verdict)
        )
        return classified_df.withColumn("rule", F.concat("rule.host", "rule.path"))


def train(
    labelled_df: DataFrame, max_examples: int = 20_000, penalty: float = 1e-3
) -> UrlModel:
    """Fit on at most ``max_examples`` rows of ``url`` and ``label`` (1: block, 0: allow).

    Rows with nulls and duplicate rows are dropped. Unless both classes are present, every URL
    scores the smoothed fraction of blocked examples, which is 0.5 for an empty training set.
    """
    valid_df = (
        labelled_df.select("url", F.col("label").cast("int"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    with scratch_scope(labelled_df.sparkSession):
        sample_df = bounded_sample(valid_df.distinct(), "url", max_examples)
        terms = _hash_char_ngrams(extract_host("url"), path_of("url"))
        examples_df = materialized(sample_df.select(terms.alias("terms"), "label"))
        num_examples, num_blocked = examples_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if 0 < num_blocked < num_examples:
            return UrlModel(
                logistic.fit(examples_df, penalty, telling=F.col("label") == 1)
            )
    odds = (num_blocked + 1) / (num_examples - num_blocked + 1)
    return UrlModel(logistic.HashedLogistic([0.0, math.log(odds)], {}))


def _hash_char_ngrams(host: Column, path: Column) -> Column:
    """Hash character n-grams, using separate feature namespaces for the host and the path."""

    def hash_ngrams(namespace: str, text: Column, length: int) -> Column:
        ngrams = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
        return F.transform(ngrams, lambda ngram: F.hash(F.lit(namespace), ngram))

    parts = {"host": F.concat(F.lit("."), host, F.lit("/")), "path": F.lower(path)}
    return F.concat(
        *(hash_ngrams(*part, n) for part in parts.items() for n in _NGRAM_LENGTHS)
    )


def _ascii_lower(host: Column | str) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _validate_verdicts(verdicts: Iterable[str]) -> None:
    if unknown := set(verdicts) - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {sorted(unknown)}")


def _best_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the highest-priority matching rule as a struct, or null if none matches."""
    _validate_verdicts(rule.verdict for rule in rules)
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.verdict != BLOCK)
    )
    rules_array = constant(
        [rule._asdict() for rule in sorted_rules],
        "array<struct<verdict: string, host: string, path: string>>",
    )

    def matches_url(rule: Column) -> Column:
        is_subdomain = host.endswith(F.concat(F.lit("."), rule["host"]))
        return ((host == rule["host"]) | is_subdomain) & path.startswith(rule["path"])

    return F.get(F.filter(rules_array, matches_url), 0)


def _join_matching_rule(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add the highest-priority match from ``rules_df`` as a ``rule`` struct, or null if none.

    Each URL's domain suffixes are joined to their rules' path lengths, and its path is truncated
    to those lengths to form join keys. This avoids comparing a URL with every rule for its host.
    """
    verdict = F.col("verdict")
    domain = F.col("domain")
    prefix = F.col("prefix")
    invalid_rules_df = rules_df.filter(verdict.isNull() | ~verdict.isin(ALLOW, BLOCK))
    _validate_verdicts(rule.verdict for rule in invalid_rules_df.take(1))
    unique_rules_df = materialized(
        rules_df.filter(F.col("host").isNotNull())
        .groupBy(
            _ascii_lower("host").alias("domain"),
            F.ifnull("path", F.lit("")).alias("prefix"),
        )
        .agg(F.max_by(verdict, verdict == BLOCK).alias("verdict"))
    )
    max_depth = unique_rules_df.agg(F.max(_label_count(domain))).first()[0] or 1
    lengths_df = unique_rules_df.groupBy("domain").agg(
        F.collect_set(F.length(prefix)).alias("lengths")
    )

    label_counts = F.sequence(
        F.lit(1), F.least(_label_count(F.col("host")), F.lit(max_depth))
    )
    domains_df = (
        df.select("host", "path")
        .distinct()
        .withColumn("labels", F.explode(label_counts))
        .withColumn("domain", F.expr("substring_index(host, '.', -labels)"))
    )
    path_prefixes = F.explode(
        F.transform("lengths", lambda length: F.left("path", length))
    )
    prefixes_df = join_lookup(domains_df, lengths_df, ["domain"], "inner").withColumn(
        "prefix", path_prefixes
    )
    rule = F.struct(verdict, domain.alias("host"), prefix.alias("path"))
    priority = F.array(F.length(domain) + F.length(prefix), F.length(domain))
    best_rules_df = materialized(
        join_lookup(prefixes_df, unique_rules_df, ["domain", "prefix"], "inner")
        .groupBy("host", "path")
        .agg(F.max_by(rule, priority).alias("rule"))
    )
    packed_df = df.select("host", "path", F.struct("*").alias("row"))
    joined_df = join_lookup(packed_df, best_rules_df, ["host", "path"])
    return joined_df.select(
        F.col("row").withField("rule", F.col("rule")).alias("row")
    ).select("row.*")


def _label_count(host: Column) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1
