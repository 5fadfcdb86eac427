"""Licence detection: a paragraph classifier whose predictions are confirmed against templates.

A sparse logistic regression on word unigrams and bigrams predicts a licence family or "unknown".
It is trained on augmented templates and on background paragraphs sampled from the corpus, and
the probability of "unknown" is calibrated on held-out examples.
Scanning classifies every paragraph in a single projection built from Spark SQL functions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm import logistic
from larder.llm.expressions import LINE_BREAK, constant, let, split_paragraphs
from larder.llm.license_texts import HARD_NEGATIVES, TEMPLATES
from larder.llm.sampling import bounded_sample
from larder.sources.folders import materialized, scratch_scope

_VARIANTS = 20
_FOLDS = 5
_DROPPED_WORDS = 10
_MIN_EXCERPT_WORDS = 24
# Minimum number of bigrams a template fragment needs to reach a containment score of 1.
_FRAGMENT_BIGRAMS = 8


@dataclass(frozen=True)
class LicenseModel:
    """Licence classifier. Class 0 is "unknown", and class n is the n-th family of ``templates``."""

    templates: Mapping[str, Sequence[str]]
    regression: logistic.HashedLogistic
    slope: float
    intercept: float

    def scan(
        self,
        docs: DataFrame,
        min_probability: float = 0.5,
        min_similarity: float = 0.6,
        separator: str = LINE_BREAK,
    ) -> DataFrame:
        """Add or replace ``findings`` and ``licenses`` on every row, including duplicates.

        A finding is a paragraph whose licence probability is at least ``min_probability``. It has
        the zero-based ``paragraph`` index, the most likely ``family`` (the first on ties), the
        ``probability``, the ``similarity`` to that family's closest template, and a ``confirmed``
        flag set when the similarity is at least ``min_similarity``. ``licenses`` lists the
        confirmed families sorted by name. Texts are scanned in full; both arrays are empty for a
        null or empty text.
        """
        families = constant(list(self.templates), "array<string>")
        family_templates = constant(
            list(self.templates.values()), "array<array<string>>"
        )

        def score_paragraph(paragraph: Column, index: Column) -> Column:
            margins = self.regression.margins(let(_tokenize(paragraph), _hash_terms))
            return F.struct(
                index.alias("n"), paragraph.alias("text"), margins.alias("margins")
            )

        def predict_probability(paragraph: Column) -> Column:
            return 1 / (
                1
                + F.exp(
                    -(
                        _top_family_log_odds(paragraph["margins"]) * self.slope
                        + self.intercept
                    )
                )
            )

        def build_finding(paragraph: Column) -> Column:
            family_margins = _known(paragraph["margins"])
            best_idx = (
                F.array_position(family_margins, F.array_max(family_margins)) - 1
            ).cast("int")
            return let(
                _bigram_containment(paragraph["text"], family_templates[best_idx]),
                lambda similarity: F.struct(
                    paragraph["n"].alias("paragraph"),
                    families[best_idx].alias("family"),
                    predict_probability(paragraph).alias("probability"),
                    similarity.alias("similarity"),
                    (similarity >= min_similarity).alias("confirmed"),
                ),
            )

        paragraphs = F.transform(split_paragraphs("text", separator), score_paragraph)
        candidates = F.filter(
            paragraphs,
            lambda paragraph: predict_probability(paragraph) >= min_probability,
        )
        confirmed = F.filter("findings", lambda finding: finding["confirmed"])
        return docs.withColumn(
            "findings", F.transform(candidates, build_finding)
        ).withColumn("licenses", F.array_sort(F.array_distinct(confirmed["family"])))


def train(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    sample_size: int = 1500,
    reg_param: float = 1e-3,
) -> LicenseModel:
    """Fit and calibrate a licence classifier on the templates and sampled corpus paragraphs.

    One paragraph from each of up to ``sample_size`` documents is used as a negative example,
    unless it resembles a template. If ``docs`` is empty, the model is trained on the templates
    and the built-in hard negatives alone.
    """
    with scratch_scope(docs.sparkSession):
        examples = materialized(
            _build_training_examples(docs, templates, sample_size).coalesce(1)
        )
        is_license = F.col("label") > 0
        is_held_out = F.col("fold") == _FOLDS - 1
        regression = logistic.fit(
            examples.filter(~is_held_out), reg_param, telling=F.col("is_notice")
        )
        log_odds = let(regression.margins(F.col("terms")), _top_family_log_odds)
        calibration_examples = examples.filter(is_held_out).select(
            array_to_vector(F.array(log_odds)).alias("features"),
            is_license.cast("int").alias("label"),
        )
        calibrator = LogisticRegression(regParam=reg_param, tol=1e-4).fit(
            materialized(calibration_examples)
        )
    return LicenseModel(
        templates, regression, float(calibrator.coefficients[0]), calibrator.intercept
    )


def _build_training_examples(
    docs: DataFrame, templates: Mapping[str, Sequence[str]], sample_size: int
) -> DataFrame:
    """Build training examples with columns ``label, fold, is_notice, terms``.

    Combines augmented templates and hard negatives, background paragraphs from the corpus, and
    the same paragraphs with a licence notice appended.
    """
    notices = [
        {"label": label, "text": text}
        for label, texts in enumerate(templates.values(), start=1)
        for text in texts
    ]
    hard_negatives = [{"label": 0, "text": text} for text in ["", *HARD_NEGATIVES]]
    schema = "array<struct<label: int, text: string>>"
    augmented = (
        docs.sparkSession.range(0, _VARIANTS, numPartitions=1)
        .select("id", F.inline(constant(notices + hard_negatives, schema)))
        .withColumn("words", _tokenize(F.col("text")))
        .select(
            "label",
            (F.col("id") % _FOLDS).alias("fold"),
            _augment_words().alias("words"),
        )
    )

    doc_hash = F.xxhash64("doc_id")
    paragraphs = split_paragraphs("text")
    template_texts = constant([notice["text"] for notice in notices], "array<string>")
    background = materialized(
        bounded_sample(docs.select("doc_id", "text"), "doc_id", sample_size)
        .withColumn(
            "text", paragraphs[F.pmod(doc_hash, F.size(paragraphs)).cast("int")]
        )
        .filter(_bigram_containment(F.col("text"), template_texts) < 0.5)
        .withColumn("fold", F.pmod(F.xxhash64(doc_hash), F.lit(_FOLDS)))
    )
    notice = constant(notices, schema)[F.pmod(F.hash(doc_hash), F.lit(len(notices)))]
    negatives = background.select(F.lit(0), "fold", _tokenize(F.col("text")))
    positives = background.select(
        notice["label"], "fold", _tokenize(F.concat_ws(" ", "text", notice["text"]))
    )
    corpus_examples = negatives.union(positives).withColumn("is_notice", F.lit(False))
    examples = augmented.withColumn("is_notice", F.col("label") > 0).union(
        corpus_examples
    )
    return examples.withColumn("terms", _hash_terms(F.col("words"))).drop("words")


def _augment_words() -> Column:
    """Return ``words`` unchanged if ``id`` is 0, else a pseudorandom excerpt with word dropout."""
    words = F.col("words")
    variant_hash = F.xxhash64("id", "text")
    max_offset = F.greatest(F.size(words) - _MIN_EXCERPT_WORDS, F.lit(0))
    excerpt = F.slice(
        words, F.pmod(variant_hash, max_offset + 1).cast("int") + 1, _MIN_EXCERPT_WORDS
    )
    augmented = F.filter(
        excerpt,
        lambda _, i: F.pmod(F.xxhash64(variant_hash, i), F.lit(_DROPPED_WORDS)) > 0,
    )
    return F.when(F.col("id") == 0, words).otherwise(augmented)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _hash_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(next_words, lambda next_word, i: F.hash(words[i], next_word))


def _hash_terms(words: Column) -> Column:
    return F.concat(F.transform(words, lambda word: F.hash(word)), _hash_bigrams(words))


def _known(margins: Column) -> Column:
    return F.slice(margins, 2, F.size(margins))


def _top_family_log_odds(margins: Column) -> Column:
    """Return the log-odds of the most likely family against "unknown"."""
    return F.array_max(_known(margins)) - margins[0]


def _bigram_containment(paragraph: Column, template_texts: Column) -> Column:
    """Return the paragraph's highest bigram containment with any template, in either direction."""

    def distinct_bigrams(text: Column) -> Column:
        return F.array_distinct(let(_tokenize(text), _hash_bigrams))

    def containment(bigrams: Column, template: Column) -> Column:
        min_size = F.least(
            F.size(template), F.greatest(F.size(bigrams), F.lit(_FRAGMENT_BIGRAMS))
        )
        return F.size(F.array_intersect(bigrams, template)) / F.greatest(
            min_size, F.lit(1)
        )

    template_bigrams = F.transform(template_texts, distinct_bigrams)
    return let(
        distinct_bigrams(paragraph),
        lambda bigrams: F.array_max(
            F.transform(
                template_bigrams, lambda template: containment(bigrams, template)
            )
        ),
    )
