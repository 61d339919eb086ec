"""Interpretable text quality classifier: an additive model over document-level statistics."""

import math
import string
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import column
from tillsight.llm.additive_model import (
    AdditiveModel,
    BoostingSettings,
    fit_additive_model,
)
from tillsight.llm.batches import list_array, to_utf8_bytes
from tillsight.llm.sampling import bounded_sample

MAX_TRAINING_ROWS = 30_000
QUALITY_THRESHOLD = 0.7

# Each byte class yields one feature: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+=@^_~",
    "separators_and_brackets": b"|/\\<>[]{}",
    "beyond_ascii": bytes(range(128, 256)),
}
FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "mean_word_length",
    "short_words",
    "long_words",
    "repeated_words",
    "commonest_word",
    "stuttered_words",
    "repeated_word_pairs",
    "log_words_per_line",
    "repeated_lines",
    "finished_lines",
)

_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
_SHORT_WORD, _LONG_WORD = 3, 20


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. ``additive.terms`` holds its lookup tables, whose feature indices refer to ``FEATURES``."""

    additive: AdditiveModel

    @property
    def is_informed(self) -> bool:
        """Whether the model learned any signal from the labels. If not, every text gets the same score."""
        return any(term.table.any() for term in self.additive.terms)

    def score(self, text: str = "text") -> Column:
        """Return a column with the predicted probability that the text is high quality.

        The score depends only on the full, untruncated text, so duplicates score the same. Null is treated as empty.
        """
        additive = self.additive

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(additive.probabilities(_build_feature_matrix(texts)))

        # Marked nondeterministic only to stop Spark from re-evaluating the UDF for each expression that uses it.
        return quality_score.asNondeterministic()(to_utf8_bytes(text))

    def accepted(
        self, docs: DataFrame, text: str = "text", threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows of ``docs`` that score at least ``threshold``, unchanged."""
        return docs.filter(self.score(text) >= threshold)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings = BoostingSettings(),
) -> QualityModel:
    """Fit the classifier on at most ``max_rows`` labelled documents, sampled by key hash.

    Labels other than 0 and 1, null keys and labels with no matching document are ignored. Each key is deduplicated
    to its lowest label and one of its texts. With no valid labels, every text scores 0.5. Other columns are ignored.
    """

    @F.arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        return list_array(
            _build_feature_matrix(texts).ravel(), np.full(len(texts), len(FEATURES))
        )

    texts = docs.select(column(key).alias("key"), to_utf8_bytes(text).alias("text"))
    raw_labels = labels.select(
        column(key).alias("key"), column(label).cast("double").alias("label")
    )
    valid_labels = (
        raw_labels.filter(F.col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.min("label").alias("label"))
    )
    sample = bounded_sample(
        valid_labels.join(texts.select("key"), "key", "left_semi"), "key", max_rows
    )
    featurized = texts.join(F.broadcast(sample), "key").select(
        "key", "label", featurize("text").alias("features")
    )
    examples = (
        featurized.groupBy("key", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("key")
    )

    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return QualityModel(
        fit_additive_model(feature_matrix, examples["label"].to_numpy(), settings)
    )


def is_held_out(key: str = "doc_id") -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the classifier."""
    return F.crc32(column(key).cast("string")) % 4 == 2


def extract_text_features(content: bytes) -> list[float]:
    """Compute ``FEATURES`` for one text. Most are fractions of its bytes, words or lines, and are 0 if it has none."""
    words = content.lower().split()
    lines = [line for line in map(bytes.strip, content.splitlines()) if line]
    word_count = max(len(words), 1)
    line_count = max(len(lines), 1)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_frequencies = Counter(words)
    return [
        *np.bincount(np.frombuffer(content, np.uint8), minlength=256)
        @ _BYTE_CLASS_MATRIX
        / max(len(content), 1),
        math.log1p(len(words)),
        word_lengths.sum() / word_count,
        np.count_nonzero(word_lengths <= _SHORT_WORD) / word_count,
        np.count_nonzero(word_lengths >= _LONG_WORD) / word_count,
        (len(words) - len(word_frequencies)) / word_count,
        max(word_frequencies.values(), default=0) / word_count,
        sum(map(eq, words, words[1:])) / word_count,
        (word_count - 1 - len(set(zip(words, words[1:])))) / word_count,
        math.log1p(len(words) / line_count),
        (len(lines) - len(set(lines))) / line_count,
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / line_count,
    ]


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array(
        [extract_text_features(text.as_py()) for text in texts], float
    ).reshape(-1, len(FEATURES))
