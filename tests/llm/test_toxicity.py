"""Insults in disguise.  The labelled texts are made up: one insult stands in every toxic one."""

import numpy as np

from channelscope.llm import toxicity


def test_signs_and_letters_inside_an_insult_do_not_hide_it(spark):
    rng = np.random.default_rng(7)
    clean = [" ".join("".join(rng.choice(list("abcdefghilmnorst"), 6)) for _ in range(20)) for _ in range(300)]
    rows = [(f"{text} blockhead" if i % 5 == 0 else text, int(i % 5 == 0)) for i, text in enumerate(clean)]
    model = toxicity.train_toxicity_model(spark.createDataFrame(rows, "text string, toxic int"))
    asked = ["you blockhead", "you b--l--o--c--k--h--e--a--d", "you b l o c k h e a d", "you blxockhead", clean[1], "", None]
    frame = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(frame, model, keep=("doc_id",)).collect()}
    assert scores[0] == scores[1] == scores[2] > 0.5 and scores[3] > 0.3 > max(scores[4], scores[5], scores[6])
