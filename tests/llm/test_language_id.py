"""Codewords and predictions for any number of languages."""

import numpy as np
import pytest

from channelscope.llm import language_id


def test_every_bit_splits_the_languages_and_no_two_share_a_codeword():
    for languages in range(2, 41):
        codes = language_id.codewords(languages)
        assert np.all(np.abs(codes.sum(axis=0)) < languages)
        assert len(np.unique(codes, axis=0)) == languages


@pytest.mark.parametrize("languages", [2, 9])
def test_languages_are_told_apart(spark, languages):
    rng = np.random.default_rng(languages)
    alphabets = [rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6) for _ in range(languages)]
    rows = [(f"l{k}", " ".join("".join(rng.choice(alphabets[k], 6)) for _ in range(30))) for k in range(languages) for _ in range(20)]
    model = language_id.train_language_model(spark.createDataFrame(rows[::2], "lang string, text string"))
    found = language_id.identify_languages(spark.createDataFrame(rows[1::2], "lang string, text string"), model, keep=("lang",)).collect()
    assert all(r.lang_pred == r.lang and 0 < r.score <= 1 for r in found)
