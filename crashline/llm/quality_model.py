"""Text quality classifier: document-level features scored by an additive model of lookup tables.

Training collects the features of a bounded sample of labelled texts. Scoring is one pass without a shuffle.
"""

import math
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col

from crashline.functions.batches import apply_batched_udf
from crashline.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from crashline.llm.rows import bounded_sample
from crashline.llm.text import STOP_WORDS
from crashline.llm.workers import to_utf8_bytes, window_hashes, word_hashes

MAX_TRAINING_ROWS = 100_000

FEATURES = (
    "log_words",
    "word_bytes",
    "words_per_line",
    "lower_case_share",
    "capital_share",
    "digit_share",
    "stop_and_comma_share",
    "other_punctuation_share",
    "non_ascii_share",
    "byte_entropy",
    "stop_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "finished_line_share",
)

_BYTE_CLASSES = [
    np.array(list(byte_values))
    for byte_values in (
        string.ascii_lowercase.encode(),
        string.ascii_uppercase.encode(),
        string.digits.encode(),
        b".,",
        string.punctuation.encode().translate(None, b".,"),
        range(128, 256),
    )
]
_STOP_WORDS = frozenset(word.encode() for word in STOP_WORDS)


def text_features(text: bytes) -> list[float]:
    """Return the text's feature vector in FEATURES order, or all zeros if it has no words."""
    words = text.lower().split()
    if not words:
        return [0.0] * len(FEATURES)
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    byte_probs = byte_counts[byte_counts > 0] / len(text)
    word_counts = Counter(words)
    hashes = word_hashes(words)
    trigrams = np.sort(window_hashes(hashes, 3))
    return [
        math.log(len(words)),
        len(text) / len(words),
        len(words) / len(lines),
        *(byte_counts[byte_values].sum() / len(text) for byte_values in _BYTE_CLASSES),
        -(byte_probs * np.log2(byte_probs)).sum(),
        sum(word_counts[word] for word in _STOP_WORDS.intersection(word_counts))
        / len(words),
        len(word_counts) / len(words),
        max(word_counts.values()) / len(words),
        np.count_nonzero(hashes[1:] == hashes[:-1]) / len(words),
        np.count_nonzero(trigrams[1:] == trigrams[:-1]) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(line[-1] in b'.?!"' for line in lines) / len(lines),
    ]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a model to predict `labels.quality` from text, on a hash-based sample of up to `max_training_rows` labels.

    Labels other than 0 and 1 (including null), null ids and ids without a matching document are ignored. Duplicate
    rows count once, and an id with both labels counts once per label. With fewer than two classes, as with empty
    input, every text gets the smoothed positive rate, or 0.5 if there are no labels. Other columns are ignored.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        "doc_id", "quality"
    )
    sample = bounded_sample(valid_labels, max_training_rows, "doc_id", "quality")
    labelled = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .withColumn("features", _extract_features())
    )
    examples = labelled.groupBy("doc_id", "quality").agg(
        F.min("features").alias("features")
    )
    train_table = examples.toArrow().sort_by(
        [("doc_id", "ascending"), ("quality", "ascending")]
    )
    return fit_additive_model(
        _to_feature_matrix(train_table["features"].combine_chunks()),
        train_table["quality"].to_numpy(),
        boosting,
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a quality `score` from 0 to 1 for the full `text`, and `predicted`: 1 if the score is at least 0.5, else 0.

    Null text is scored as empty, and identical texts get the same score. Other columns, including nulls, do not affect
    the score and pass through unless they share a name with an output column. Empty input yields empty output.
    """

    @arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(features)))

    return docs.withColumn("score", score(_extract_features())).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )


def _extract_features() -> Column:
    return apply_batched_udf(text_features, "array<double>", to_utf8_bytes("text"))


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))
