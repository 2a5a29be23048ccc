"""Detect licence notices at the paragraph level.

A multinomial logistic regression on binary unigram and bigram features predicts the licence family, with additional
classes for non-licence text and unknown licences. Probabilities are calibrated on held-out examples, and a predicted
family is accepted only if the paragraph also contains most of one of its templates. The model is trained with MLlib;
inference is a single projection of built-in functions, with no shuffle or Python worker.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    exists,
    exp,
    explode,
    from_json,
    get,
    lit,
    log,
    lower,
    min_by,
    percentile,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from crashline.llm.license_texts import (
    FAMILIES,
    HARD_NEGATIVES,
    OTHER_LICENSES,
    ALL_RIGHTS_RESERVED,
    LicenseFamily,
)
from crashline.llm.rows import bounded_sample, with_struct_fields
from crashline.llm.text import STOP_WORDS, let
from crashline.sinks.scratch import materialize

NONE = "none"
UNKNOWN = "unknown"
MAX_BACKGROUND_ROWS = 5000

_NUM_VARIANTS = 6
_HELD_OUT_VARIANT = _NUM_VARIANTS - 1
_FALSE_POSITIVE_RATE = 0.005

# The corpus is unlabelled, so paragraphs that may be notices are excluded from the negative examples.
_NOTICE_CANDIDATE_PATTERN = "(?i)licen[cs]|copyright|©|public domain|creative commons|reserved|vorbehalten|réservés|reservados"


@dataclass(frozen=True)
class LicenseModel:
    """A fitted classifier stored as JSON-serializable values. Its size depends only on the templates."""

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: dict[str, list[list[str]]]
    temperature: float = 1.0
    min_probability: float = 0.5

    def logits(self, features: Column) -> Column:
        weights = _nested_literal(self.weights, "map<string, array<double>>")
        return aggregate(
            features,
            _nested_literal(self.intercepts, "array<double>"),
            lambda acc, feature: zip_with(
                acc, weights[feature], lambda total, weight: total + weight
            ),
        )

    def similarity(self, family: Column, features: Column) -> Column:
        """Return the maximum containment of any of the family's templates in `features`, or null if it has none."""
        templates = _nested_literal(
            self.templates, "map<string, array<array<string>>>"
        )[family]
        return array_max(
            transform(templates, lambda x: size(array_intersect(x, features)) / size(x))
        )


def train_license_model(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = FAMILIES,
    max_background_rows: int = MAX_BACKGROUND_ROWS,
) -> LicenseModel:
    """Train the classifier on the families' reference texts, using paragraphs from `docs` as negative examples.

    Up to `max_background_rows` documents are sampled by hash, and one paragraph is taken from each. Null texts are
    skipped, and `docs` may be empty.
    """
    spark = docs.sparkSession
    classes = [NONE, UNKNOWN, *families]
    examples = {
        NONE: HARD_NEGATIVES * _NUM_VARIANTS,
        UNKNOWN: OTHER_LICENSES.examples(),
    }
    notices = _build_labelled_examples(
        spark, examples | {name: family.examples() for name, family in families.items()}
    )
    vocabulary = sorted(
        {feature for notice in notices.collect() for feature in notice.features}
    )
    variants = _augment_notices(
        notices, _sample_background(docs, vocabulary, max_background_rows)
    )
    variants = variants.withColumn(
        "label", array_position(lit(classes), col("family")) - 1
    )
    # The training set is bounded in size, and a single partition keeps each training iteration to one task.
    variants = materialize(
        variants.repartition(1).sortWithinPartitions(*variants.columns),
        "license-examples",
    )

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "features", "vector", binary=True
    )
    estimator = LogisticRegression(
        featuresCol="vector",
        family="multinomial",
        regParam=1e-4,
        standardization=False,
        maxIter=60,
    )
    lr_model = estimator.fit(
        vectorizer.transform(variants.filter(col("variant") != _HELD_OUT_VARIANT))
    )
    templates = _build_labelled_examples(
        spark, {name: family.templates() for name, family in families.items()}
    ).collect()
    model = LicenseModel(
        classes,
        lr_model.interceptVector.toArray().tolist(),
        dict(
            zip(
                vocabulary,
                lr_model.coefficientMatrix.toArray().T.round(4).tolist(),
                strict=True,
            )
        ),
        {
            name: [
                row.features for row in templates if row.family == name and row.features
            ]
            for name in families
        },
    )
    return _calibrate_model(model, variants.filter(col("variant") == _HELD_OUT_VARIANT))


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_similarity: float = 0.8,
    paragraph_break: str = "\n",
) -> DataFrame:
    """Add the `notices` detected in the paragraphs of `text`, the confirmed `licenses` and a primary `license`.

    Each notice contains its zero-based `paragraph` index, the `predicted` class and its `probability`, the
    `similarity` to the nearest template, and its `family`, which is `unknown` unless both scores meet their thresholds.
    `license` is the most probable confirmed grant, else `all-rights-reserved`, else `unknown` if there is any notice,
    else `none`; ties go to the earlier paragraph. For hard-wrapped text, set `paragraph_break` to match blank lines.

    Null and empty texts have no notices. Rows are processed independently, so duplicates get identical results. Other
    columns are preserved, including nulls, unless they share a name with an output column. Empty input yields no rows.
    """

    def detect_notice(paragraph: Column, index: Column) -> Column:
        def build_notice(features: Column, probabilities: Column) -> Column:
            probability = array_max(probabilities)
            predicted = lit(model.classes)[
                array_position(probabilities, probability) - 1
            ]
            similarity = model.similarity(predicted, features)
            is_confirmed = (probability >= model.min_probability) & (
                similarity >= min_similarity
            )
            fields = {
                "paragraph": index,
                "family": when(is_confirmed, predicted).otherwise(UNKNOWN),
                "predicted": predicted,
                "probability": probability,
                "similarity": similarity,
            }
            return when(
                predicted != NONE,
                struct(*(value.alias(name) for name, value in fields.items())),
            )

        def classify(features: Column) -> Column:
            probabilities = _softmax(model.logits(features), lit(model.temperature))
            return when(
                size(features) > 0,
                let(probabilities, lambda probs: build_notice(features, probs)),
            )

        return let(_extract_features(paragraph, list(model.weights)), classify)

    def sort_key(notice: Column) -> Column:
        rank = (
            when(notice["family"] == UNKNOWN, 2)
            .when(notice["family"] == ALL_RIGHTS_RESERVED, 1)
            .otherwise(0)
        )
        return struct(
            rank.alias("rank"),
            (-notice["probability"]).alias("doubt"),
            notice.alias("notice"),
        )

    def build_summary(notices: Column) -> Column:
        return struct(
            coalesce(
                array_min(transform(notices, sort_key))["notice"]["family"], lit(NONE)
            ).alias("license"),
            sort_array(array_distinct(array_remove(notices["family"], UNKNOWN))).alias(
                "licenses"
            ),
            notices.alias("notices"),
        )

    paragraphs = split(coalesce("text", lit("")), paragraph_break)
    return with_struct_fields(
        docs, let(array_compact(transform(paragraphs, detect_notice)), build_summary)
    )


def _nested_literal(value, schema: str) -> Column:
    """Build a nested literal from JSON, which Spark constant-folds once, instead of from thousands of calls."""
    return from_json(lit(json.dumps(value)), schema)


def _extract_features(
    paragraph: Column, vocabulary: Sequence[str] | None = None
) -> Column:
    """Extract distinct unigrams and bigrams that contain a non-stop word, restricted to `vocabulary` if given."""

    def is_content_word(word: Column) -> Column:
        return ~word.isin(sorted(STOP_WORDS))

    def build_ngrams(words: Column) -> Column:
        def build_bigram(word: Column, i: Column) -> Column:
            next_word = get(words, i + 1)
            return when(
                is_content_word(word) | is_content_word(next_word),
                concat(word, lit(" "), next_word),
            )

        ngrams = concat(
            F.filter(words, is_content_word),
            array_compact(transform(words, build_bigram)),
        )
        if vocabulary is None:
            return array_distinct(ngrams)
        # Every vocabulary bigram contains a vocabulary unigram, so most paragraphs can skip bigram generation.
        has_known_word = exists(
            words,
            lambda word: word.isin([term for term in vocabulary if " " not in term]),
        )
        known_ngrams = array_distinct(
            F.filter(ngrams, lambda ngram: ngram.isin(vocabulary))
        )
        return when(has_known_word, known_ngrams).otherwise(array())

    return let(
        regexp_extract_all(lower(paragraph), lit(r"[\p{L}\p{N}]+"), 0), build_ngrams
    )


def _softmax(logits: Column, temperature: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return let(
            array_max(values),
            lambda max_logit: transform(
                values, lambda x: exp((x - max_logit) / temperature)
            ),
        )

    def normalize(exp_logits: Column) -> Column:
        total = aggregate(exp_logits, lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda denominator: transform(exp_logits, lambda x: x / denominator)
        )

    return let(let(logits, exponentiate), normalize)


def _build_labelled_examples(
    spark: SparkSession, texts_by_family: Mapping[str, Sequence[str]]
) -> DataFrame:
    rows = [
        {"family": family, "text": text}
        for family, texts in texts_by_family.items()
        for text in texts
    ]
    exploded = posexplode(
        _nested_literal(rows, "array<struct<family: string, text: string>>")
    ).alias("number", "row")
    indexed = spark.range(1, numPartitions=1).select(exploded)
    return indexed.select(
        "number", "row.family", _extract_features(col("row.text")).alias("features")
    )


def _sample_background(
    docs: DataFrame, vocabulary: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample non-licence paragraphs and return their features, each with a pseudorandom hash as `number`."""
    sample = bounded_sample(docs.select("doc_id", "text"), max_rows, "doc_id", "text")
    doc_hash = xxhash64("text", "doc_id")
    paragraph = let(
        split("text", "\n"),
        lambda paragraphs: paragraphs[pmod(doc_hash, size(paragraphs))],
    )
    candidates = sample.filter("text IS NOT NULL").select(
        doc_hash.alias("number"), paragraph.alias("paragraph")
    )
    negatives = candidates.filter(~col("paragraph").rlike(_NOTICE_CANDIDATE_PATTERN))
    features = negatives.select(
        "number", _extract_features(col("paragraph"), vocabulary).alias("features")
    )
    return materialize(features, "license-background")


def _augment_notices(notices: DataFrame, background: DataFrame) -> DataFrame:
    """Return the notices, their variants with feature dropout and background context, and the background negatives."""
    num_buckets = lit(background.count() // 2 + 1)
    bucketed = background.groupBy(pmod("number", num_buckets).alias("slot"))
    contexts = bucketed.agg(min_by("features", "number").alias("context"))
    variants = notices.withColumn(
        "variant", explode(sequence(lit(0), lit(_NUM_VARIANTS - 1)))
    )
    with_context = variants.withColumn(
        "slot", pmod(xxhash64("number", "variant"), num_buckets)
    ).join(contexts, "slot", "left")
    retained_features = F.filter(
        "features", lambda feature: xxhash64("number", "variant", feature) % 10 != 0
    )
    augmented_features = array_union(retained_features, coalesce("context", array()))
    features = when(col("variant") == 0, col("features")).otherwise(augmented_features)
    negatives = background.select(
        lit(NONE), pmod("number", lit(_NUM_VARIANTS)), "features"
    )
    return with_context.select("family", "variant", features.alias("features")).union(
        negatives
    )


def _calibrate_model(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    """Tune the temperature by log loss, then the probability threshold to meet the target false positive rate."""
    scored = materialize(
        held_out.select("label", model.logits(col("features")).alias("logits")),
        "license-logits",
    )
    grid = scored.withColumn(
        "temperature", explode(lit([2 ** (step / 4) for step in range(-8, 9)]))
    )
    likelihood = _softmax(col("logits"), col("temperature"))[col("label")]
    losses = grid.groupBy("temperature").agg(
        avg(-log(likelihood + 1e-12)).alias("loss")
    )
    temperature = losses.orderBy("loss", "temperature").first().temperature

    first_family_index = model.classes.index(UNKNOWN) + 1
    probabilities = _softmax(col("logits"), lit(temperature))
    max_family_prob = array_max(
        F.slice(probabilities, first_family_index + 1, len(model.classes))
    )
    (threshold,) = (
        scored.filter(col("label") < first_family_index)
        .agg(percentile(max_family_prob, 1 - _FALSE_POSITIVE_RATE))
        .first()
    )
    return replace(
        model,
        temperature=temperature,
        min_probability=max(threshold or 0, model.min_probability),
    )
