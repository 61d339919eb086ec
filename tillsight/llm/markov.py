"""Distinguish random strings from ordinary identifiers using two character-level Markov models in Spark SQL."""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import column
from tillsight.llm.batches import text_or_empty
from tillsight.llm.expressions import literal_array, literal_table, bind_once
from tillsight.llm.sampling import bounded_sample

MAX_DOCUMENTS = 500
SAMPLES_PER_DOCUMENT = 10

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(_CHARACTER_CLASSES)

_CLASS_BY_CHARACTER = {
    character: members for members in _CHARACTER_CLASSES for character in members
}
# Interpolation weight of the character-class prior in each transition probability. It keeps identifiers in a
# language missing from the training samples from being scored as random.
_CLASS_WEIGHT = 0.4
# Words that are common in source code identifiers.
_CODE_WORDS = """abstract account adapter application array async attribute buffer builder button cache callback
change check child class click client column config connection container content context controller count create
current data default delete directory document element error event exception execute factory field file filter
format function get handler header helper http image index initialize input instance interface item key layout
length list listener load manager map max message method module name network node number object option output
parent parse path pool position process property provider query queue read record request resource response result
return row select server service session set size source start state status stream string system table target
template test thread time type update user util value version view window with worker write""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """``log_ratios[i][j]`` is the random-to-ordinary log-likelihood ratio of ``ALPHABET[j]`` after ``ALPHABET[i]``."""

    log_ratios: list[list[float]]

    def score(self, token: Column) -> Column:
        """Return the random-to-ordinary log-likelihood ratio in nats. Bigrams outside ``ALPHABET`` contribute 0."""
        # Code 0 represents both out-of-alphabet characters and the start of the token.
        width = len(ALPHABET) + 1
        table = literal_array(
            [0] * width + [ratio for row in self.log_ratios for ratio in (0, *row)],
            "array<double>",
        )

        def sum_log_ratios(codes: Column) -> Column:
            ratios = F.transform(
                codes,
                lambda code, i: table[
                    F.coalesce(F.get(codes, i - 1), F.lit(0)) * width + code
                ],
            )
            return F.aggregate(ratios, F.lit(0.0), lambda acc, x: acc + x)

        return bind_once(
            F.transform(
                F.split(token, ""),
                lambda character: F.position(character, F.lit(ALPHABET)),
            ),
            sum_log_ratios,
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit the model on character bigram counts from ``(sample, is_random)`` rows. Rows with a null are ignored."""
    bigrams = F.regexp_extract_all("sample", F.lit("(?=([a-zA-Z0-9+/_-]{2}))"), 1)
    counts_df = (
        samples.select(F.col("is_random").cast("boolean"), F.explode(bigrams))
        .groupBy("is_random", "col")
        .count()
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram, count in counts_df.dropna().collect():
        counts[is_random][bigram] = count
    log_ratios = []
    for previous in ALPHABET:
        random_probs, ordinary_probs = (
            _transition_probabilities(counts[label], previous)
            for label in (True, False)
        )
        log_ratios.append(
            [round(math.log(p / q), 3) for p, q in zip(random_probs, ordinary_probs)]
        )
    return RandomnessModel(log_ratios)


def build_labelled_samples(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_documents: int = MAX_DOCUMENTS,
    per_document: int = SAMPLES_PER_DOCUMENT,
) -> DataFrame:
    """Generate ``(sample, is_random)`` training rows for a corpus that has no labelled secrets.

    Ordinary identifiers are built in common naming styles from frequent source code words and from ``per_document``
    evenly spaced phrases in each of at most ``max_documents`` documents. A similar number of random strings is
    derived from hash digests, using the alphabets typical of secret keys.
    """
    texts = docs.select(column(key).alias("key"), text_or_empty(text).alias("text"))
    all_words = F.regexp_extract_all(
        F.lower("text"), F.lit(r"(?<![a-z0-9])[a-z]{2,30}(?![a-z0-9])"), 0
    )

    def sample_phrases(words: Column) -> Column:
        stride = (F.size(words) / per_document).cast("int") + 1
        starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), stride)
        return F.transform(starts, lambda start: F.slice(words, start, 3))

    doc_phrases = bounded_sample(texts, "key", max_documents).select(
        F.explode(bind_once(all_words, sample_phrases)).alias("words")
    )
    code_phrases = literal_table(
        docs.sparkSession,
        [{"words": _CODE_WORDS}] * per_document,
        "words: array<string>",
    )
    phrases = doc_phrases.union(code_phrases).withColumn("seed", F.xxhash64("words"))
    negatives = [
        F.struct(F.lit(False).alias("is_random"), name.alias("sample"))
        for name in _generate_identifiers("words", "seed")
    ]
    positives = [
        F.struct(F.lit(True).alias("is_random"), value.alias("sample"))
        for value in _generate_random_keys("seed")
    ]
    return phrases.select(F.inline(F.array(*negatives, *positives)))


def _generate_identifiers(words: str, seed: str) -> list[Column]:
    number = F.pmod(seed, F.lit(2100))
    pascal_case = F.array_join(F.transform(words, lambda word: F.initcap(word)), "")
    return [
        F.array_join(words, ""),
        pascal_case,
        F.concat(pascal_case, (number % 65).cast("string")),
        F.array_join(words, "_"),
        F.upper(F.array_join(words, "_")),
        F.concat_ws("-", words, number.cast("string")),
        F.concat_ws("/", number.cast("string"), words),
    ]


def _generate_random_keys(seed: str) -> list[Column]:
    digest = F.sha2(F.col(seed).cast("string"), 256)
    hexadecimal = F.substring(digest, 1, 16)
    base64 = F.base64(F.unhex(F.substring(digest, 17, 36)))
    return [
        hexadecimal,
        F.upper(hexadecimal),
        base64,
        F.translate(F.reverse(base64), "+/", "-_"),
        F.regexp_replace(base64, "[^A-Z0-9]", ""),
        F.regexp_replace(base64, "[^a-z0-9]", ""),
    ]


def _transition_probabilities(bigram_counts: Counter, previous: str) -> list[float]:
    """Return the probability of each character after ``previous``, smoothed towards the character-class prior."""
    class_counts = {
        members: 1
        + sum(
            bigram_counts[first + second]
            for first in _CLASS_BY_CHARACTER[previous]
            for second in members
        )
        for members in _CHARACTER_CLASSES
    }
    total = sum(bigram_counts[previous + character] for character in ALPHABET)
    probabilities = []
    for character in ALPHABET:
        prior = (
            class_counts[_CLASS_BY_CHARACTER[character]]
            / sum(class_counts.values())
            / len(_CLASS_BY_CHARACTER[character])
        )
        posterior = (bigram_counts[previous + character] + len(ALPHABET) * prior) / (
            total + len(ALPHABET)
        )
        probabilities.append(_CLASS_WEIGHT * prior + (1 - _CLASS_WEIGHT) * posterior)
    return probabilities
