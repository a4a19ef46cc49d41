"""Document statistics against plain counting; trees against what they were taught."""

import re
from collections import Counter

import numpy as np

from channelscope.llm import quality

TEXTS = [None, "", " \n\n", "a b c a b c a", "x " * 80, "one line\none line\n\n\n one line", "é#|ß <b>  7 WORDS, here!", "w" * 50_000, " ".join(map(str, range(60)))]


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {j for i, run in enumerate(runs) if Counter(runs)[run] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_and_plain_rules(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, quality int")
    model = quality.train_quality_model(docs, docs.select("doc_id", "quality"))
    found = {r.doc_id: r for r in quality.judge_quality(docs, model).collect()}
    for i, text in enumerate(TEXTS):
        assert tuple(found[i][c] for c in quality.COUNTS[:5]) == counted(text)
    # Only good documents were seen, so the trees reject none.
    assert [i for i in found if found[i].kept] == [i for i in found if not found[i].base_failed] == [8]


def test_trees_learn_and_keep_to_their_directions(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(600):
        words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(70)]
        poor = i % 4 == 0
        rows.append((i, " ".join(w + "#" * poor for w in words), int(not poor)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train_quality_model(docs.filter("doc_id < 400"), docs.select("doc_id", "quality"))
    asked = quality.judge_quality(docs.filter("doc_id >= 400"), model).join(docs, "doc_id").collect()
    assert all(r.kept == (r.quality == 1) for r in asked)


def test_scores_never_rise_against_a_direction():
    rng = np.random.default_rng(2)
    x = rng.random((2000, 2))
    good = rng.random(2000) < 0.5 + 0.4 * np.sin(9 * x[:, 0]) * x[:, 1]
    trees = quality.fit_trees(x, good, np.ones(2000), [-1, 0])
    line = np.linspace(0, 1, 200)
    for other in np.linspace(0, 1, 20):
        assert np.all(np.diff(trees.scores(np.stack([line, np.full(200, other)], 1))) <= 1e-12)
    assert np.ptp(trees.scores(x)) > 0.1


def test_no_documents_and_no_labels(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.train_quality_model(docs, labels)
    assert quality.judge_quality(docs, model).isEmpty()
    some = spark.createDataFrame([(1, TEXTS[-1])], "doc_id long, text string")
    assert [r.kept for r in quality.judge_quality(some, model).collect()] == [True]
