"""Licence notice detection using a paragraph classifier and template matching.

A logistic regression over word unigrams and bigrams assigns each paragraph a licence family or the
calibrated ``unknown`` class. A prediction is confirmed if the paragraph also names a licence in
that family or closely matches one of its clauses. Each document is assigned the family with the
most evidence. The model is embedded in the query plan as literals, so a scan needs no shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.literals import array_literal, literal_dataframe
from marginbook.llm import logistic
from marginbook.llm.documents import hash_fraction, let, valid_text
from marginbook.llm.licence_examples import (
    UNKNOWN,
    generate_examples,
    get_vocabulary_texts,
)
from marginbook.llm.licence_texts import NAME, RESERVATION, Template, standard_templates
from marginbook.sources.layout import repartition_if_small

#: A newline ends a paragraph unless it falls mid-sentence and the next line starts in lowercase.
_PARAGRAPH_END = r"\n(?:(?<![\p{L}\p{N},;]\r?\n)|(?![ \t#*/]*+\p{Ll}))"
#: Colons, question marks and unpunctuated endings are tokens too. They distinguish "License: MIT"
#: and the heading "MIT License" from a sentence that only mentions the licence.
_WORD_PATTERN = r"[\p{L}\p{N}]+|[:?]|$(?<![.!?,;\s])"
#: Matches a negation, such as "not released under the MIT License", to the end of its clause.
_NEGATION_PATTERN = (
    r"(?i)(?:\bnot|n't|\bnever|\bno longer)\s+(?:\w+\s+){0,2}(?:under|by)\b[^.,;]*"
)
#: A one- or two-word name only counts as a licence name in one of these contexts.
_NAME_CONTEXTS = (
    *(
        "under the {}",
        "under {}",
        "terms of the {}",
        "{} license",
        "{} licence",
        "{} licensed",
    ),
    *("license: {}", "licence: {}", "identifier: {}"),
)
_MATCH_FIELDS = ("licence", "similarity", "is_confirmed", "evidence")
_TEMPLATE_SCHEMA = (
    "struct<family string, licence string, kind string, pairs array<long>>"
)
#: A paragraph with fewer bigrams is too short to count as a quotation from a longer template.
_MIN_QUOTATION_LENGTH = 8


@dataclass(frozen=True)
class LicenceModel:
    """A classifier over the n-gram hashes in ``features``, plus the bigrams of each template."""

    classes: Sequence[str]
    features: Sequence[int]
    classifier: logistic.Classifier
    wordings: Sequence[dict]


def train(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    background_size: int = 1500,
) -> LicenceModel:
    """Train the model on examples generated from templates, with negatives labelled ``unknown``.

    The negatives are up to ``background_size`` paragraphs sampled from ``docs`` that match no
    template, plus sentences that negate a licence, only mention one, or name one with no template.
    The classifier is calibrated by cross-validation, holding out whole sentence patterns.
    """
    spark, templates = docs.sparkSession, templates or standard_templates()
    classes = [UNKNOWN, *sorted({template.family for template in templates})]
    phrases = list(_expand_templates(templates))
    phrase_bigrams = _extract_features(
        spark, [f"{phrase.text}." for phrase in phrases], _pairs
    )
    template_rows = [
        {
            "family": phrase.family,
            "licence": phrase.licence,
            "kind": phrase.kind,
            "pairs": bigrams,
        }
        for phrase, bigrams in zip(phrases, phrase_bigrams)
    ]
    features = sorted(
        set().union(*_extract_features(spark, get_vocabulary_texts(templates), _ngrams))
    )

    background = _sample_background(docs, template_rows, background_size)
    families, texts, groups = zip(*generate_examples(templates, background))
    feature_indices = {ngram: index for index, ngram in enumerate(features)}
    inputs = [
        np.array(
            [feature_indices[ngram] for ngram in ngrams if ngram in feature_indices],
            int,
        )
        for ngrams in _extract_features(spark, texts, _ngrams)
    ]
    labels = np.array(list(map(classes.index, families)))
    classifier = logistic.fit_calibrated(
        inputs, labels, groups, len(features), len(classes)
    )
    return LicenceModel(classes, features, classifier, template_rows)


def detect_licences(
    docs: DataFrame, model: LicenceModel, min_similarity: float = 0.6
) -> DataFrame:
    """Add ``notices``, ``family`` and ``licence`` columns, computed from each row's full text.

    A notice is a paragraph whose probability of being ``unknown`` is below 0.5. Each one holds the
    zero-based ``paragraph`` index, the most likely ``family`` and its ``probability``, the
    ``licence`` and ``similarity`` of that family's best-matching template, an ``is_confirmed``
    flag and, if confirmed, an ``evidence`` score: the shared bigram count times the similarity.

    Each row gets the family with the highest total evidence across confirmed notices, and the
    licence of that family's highest-scoring notice; ties go to the earliest. "All rights reserved"
    alone has zero evidence, so any grant outranks it. Rows with no confirmed notice, including
    null or empty texts, get the ``unknown`` family and a null licence.
    """

    def classify(paragraph: Column, index: Column) -> Column:
        return _classify_paragraph(paragraph, index, model, min_similarity)

    def notice_sort_key(notice: Column) -> Column:
        return F.struct(
            notice.evidence, -notice.paragraph, notice.licence.alias("licence")
        )

    def score_family(family: Column) -> Column:
        family_notices = F.filter(
            "notices", lambda notice: notice.is_confirmed & (notice.family == family)
        )
        total = F.aggregate(
            family_notices, F.lit(0.0), lambda acc, notice: acc + notice.evidence
        )
        sort_keys = F.transform(family_notices, notice_sort_key)
        return F.struct(
            total, F.array_max(sort_keys).alias("strongest"), family.alias("family")
        )

    notices = F.filter(
        F.transform(_split_paragraphs(), classify), lambda notice: notice.isNotNull()
    )
    # Use a generator so Spark does not inline the classifier into every reference to its result.
    notices_df = repartition_if_small(docs).withColumn(
        "notices", F.explode_outer(F.array(notices))
    )
    confirmed = F.filter("notices", lambda notice: notice.is_confirmed)
    best = F.array_max(F.transform(F.array_distinct(confirmed["family"]), score_family))
    family = F.coalesce(best["family"], F.lit(UNKNOWN))
    return notices_df.withColumns(
        {"family": family, "licence": best["strongest"]["licence"]}
    )


def _classify_paragraph(
    paragraph: Column, index: Column, model: LicenceModel, min_similarity: float
) -> Column:
    """Return a paragraph's predicted family and best template match, or null if likely unknown."""

    def confirm_prediction(prediction: Column) -> Column:
        family_templates = F.filter(
            array_literal(model.wordings, _TEMPLATE_SCHEMA),
            lambda row: row.family == prediction.family,
        )
        non_negated_bigrams = let(
            _hash_words(F.regexp_replace(paragraph, _NEGATION_PATTERN, "")), _pairs
        )
        return let(
            _best_template_match(non_negated_bigrams, family_templates, min_similarity),
            lambda best_match: F.struct(
                index.alias("paragraph"),
                prediction.family.alias("family"),
                prediction.probability.alias("probability"),
                *(best_match[name].alias(name) for name in _MATCH_FIELDS),
            ),
        )

    def predict_family(probabilities: Column) -> Column:
        class_probs = F.arrays_zip(
            probabilities.alias("probability"),
            array_literal(model.classes).alias("family"),
        )
        top_prediction = F.array_max(F.slice(class_probs, 2, len(model.classes)))
        return F.when(probabilities[0] < 0.5, let(top_prediction, confirm_prediction))

    return let(
        _softmax(_logits(let(_hash_words(paragraph), _ngrams), model)), predict_family
    )


def _split_paragraphs() -> Column:
    return F.split(valid_text(), _PARAGRAPH_END)


def _hash_words(paragraph: Column | str) -> Column:
    """Lowercase and tokenise the paragraph, then hash each token."""
    words = F.regexp_extract_all(F.lower(paragraph), F.lit(_WORD_PATTERN), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def _pairs(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(
        next_words, lambda word, prev_index: F.xxhash64(words[prev_index], word)
    )


def _ngrams(words: Column) -> Column:
    return F.concat(words, _pairs(words))


def _logits(ngrams: Column, model: LicenceModel) -> Column:
    """Sum the bias and the weights of in-vocabulary n-grams, using a hash table lookup."""
    n_buckets = 4 * len(model.features) + 1
    buckets: dict[int, list[dict]] = {}
    for index, ngram in enumerate(model.features):
        buckets.setdefault(ngram % n_buckets, []).append({"ngram": ngram, "row": index})
    hash_table = array_literal(
        map(buckets.get, range(n_buckets)), "array<struct<ngram long, row int>>"
    )
    weights = array_literal(model.classifier.weights.round(3).tolist(), "array<double>")

    def get_feature_index(ngram: Column) -> Column:
        bucket = hash_table[F.pmod(ngram, n_buckets).cast("int")]
        return F.get(F.filter(bucket, lambda entry: entry.ngram == ngram), 0)["row"]

    def add_weights(logits: Column, index: Column) -> Column:
        return F.zip_with(logits, weights[index], lambda logit, weight: logit + weight)

    indices = F.filter(
        F.array_distinct(F.transform(ngrams, get_feature_index)),
        lambda index: index.isNotNull(),
    )
    return F.aggregate(
        indices, array_literal(model.classifier.bias.tolist(), "double"), add_weights
    )


def _softmax(logits: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_logit: F.transform(values, lambda x: F.exp(x - max_logit)),
        )

    def normalise(exp_logits: Column) -> Column:
        total = F.aggregate(exp_logits, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            total,
            lambda denominator: F.transform(
                exp_logits, lambda value: value / denominator
            ),
        )

    return let(let(logits, shifted_exp), normalise)


def _best_template_match(
    bigrams: Column, templates: Column, min_similarity: float
) -> Column:
    """Return the best template match, ranked by confirmation, then evidence, then similarity.

    ``similarity`` is the overlap coefficient: shared bigrams as a fraction of the smaller set.
    Name templates must match in full.
    """

    def match_template(paragraph_bigrams: Column, template: Column) -> Column:
        paragraph_size = F.greatest(
            F.size(paragraph_bigrams), F.lit(_MIN_QUOTATION_LENGTH)
        )
        min_size = F.greatest(F.least(F.size(template.pairs), paragraph_size), F.lit(1))
        threshold = F.when(template.kind == NAME, 1.0).otherwise(min_similarity)

        def score_overlap(n_shared: Column) -> Column:
            similarity = n_shared / min_size
            has_evidence = (similarity >= threshold) & (template.kind != RESERVATION)
            return F.struct(
                (similarity >= threshold).alias("is_confirmed"),
                F.when(has_evidence, n_shared * similarity)
                .otherwise(0.0)
                .alias("evidence"),
                similarity.alias("similarity"),
                template.licence.alias("licence"),
            )

        shared_bigrams = F.filter(
            template.pairs, lambda bigram: F.array_contains(paragraph_bigrams, bigram)
        )
        return let(F.size(shared_bigrams), score_overlap)

    return let(
        F.array_distinct(bigrams),
        lambda paragraph_bigrams: F.array_max(
            F.transform(
                templates, lambda template: match_template(paragraph_bigrams, template)
            )
        ),
    )


def _expand_templates(templates: Sequence[Template]) -> Iterator[Template]:
    """Yield the templates to match against: clauses, long names, and each name in each context."""
    for template in templates:
        if template.kind != NAME or len(template.text.replace("-", " ").split()) > 2:
            yield template
        if template.kind == NAME:
            for context in _NAME_CONTEXTS:
                yield template._replace(text=context.format(template.text))


def _extract_features(
    spark: SparkSession, texts: Sequence[str], feature_fn: Callable[[Column], Column]
) -> list[list[int]]:
    """Collect the distinct n-grams or bigrams of a few texts, hashed as they are at inference."""
    texts_df = literal_dataframe(
        spark, ({"text": text} for text in texts), "text string"
    )
    features_df = texts_df.select(
        F.array_distinct(let(_hash_words("text"), feature_fn))
    )
    return [hashes for (hashes,) in features_df.collect()]


def _sample_background(
    docs: DataFrame, template_rows: Sequence[dict], sample_size: int
) -> list[str]:
    """Sample short paragraphs by hash, at most one per document, excluding template matches."""

    def select_paragraph(paragraphs: Column) -> Column:
        return paragraphs[F.pmod(F.hash(paragraphs), F.size(paragraphs))]

    sample = (
        docs.where(hash_fraction("text") <= 2 * sample_size / max(docs.count(), 1))
        .select(let(_split_paragraphs(), select_paragraph).alias("paragraph"))
        .distinct()
        .where(F.length("paragraph").between(1, 2000))
        .orderBy(F.xxhash64("paragraph"))
        .limit(sample_size)
    )
    rows = sample.select("paragraph", let(_hash_words("paragraph"), _pairs)).collect()
    template_bigrams = [set(row["pairs"]) for row in template_rows]

    def is_notice(bigrams: set[int]) -> bool:
        return any(
            len(bigrams & template) > len(template) * 2 / 3
            for template in template_bigrams
        )

    return [paragraph for paragraph, bigrams in rows if not is_notice(set(bigrams))]
