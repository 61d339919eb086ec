"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import sha256
from tests.support import rows
from tillsight.llm import queries, tables
from tillsight.llm.markov import ALPHABET, fit_randomness_model, build_labelled_samples
from tillsight.runtime import create_small_table

HEX_SECRET = "9f14a7029c8514dfe98aba92898d323168e199da"
NON_SECRET_IDENTIFIERS = (
    """getElementsByClassName AbstractSingletonProxyFactoryBean internationalization
com/questions/1234567/how-to-bake-bread Donaudampfschifffahrtsgesellschaft x86_64-unknown-linux-gnu XMLHttpRequestUpload
annual-report-2023-final-v2 4845168114407329 ------------------------ convertUtf8ToBase64String
MAX_RETRY_COUNT_EXCEEDED""".split()
)


@pytest.fixture(scope="module")
def model(spark, small_folder):
    return fit_randomness_model(
        build_labelled_samples(tables.read_documents(spark, small_folder))
    )


def test_score_sums_learned_bigram_log_ratios(spark):
    samples = [("ababab", False), ("zqzqzq", True), (None, True), ("ab", None)] * 20
    model = fit_randomness_model(
        create_small_table(spark, samples, "sample string, is_random boolean")
    )
    log_ratios = {
        a + b: model.log_ratios[ALPHABET.index(a)][ALPHABET.index(b)]
        for a, b in ("ab", "ba", "zq")
    }
    assert log_ratios["ab"] < 0 < log_ratios["zq"]
    tokens_df = create_small_table(spark, [("aba",), ("zq?ab",), ("",)], "token string")
    expected = [
        log_ratios["ab"] + log_ratios["ba"],
        log_ratios["zq"] + log_ratios["ab"],
        0,
    ]
    assert [
        score for (score,) in rows(tokens_df.select(model.score(F.col("token"))))
    ] == pytest.approx(expected)
