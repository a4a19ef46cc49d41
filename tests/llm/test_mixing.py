"""The mix meets its targets, and documents are taken as often as their chances say."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from channelscope.llm import mixing


def test_documents_are_taken_as_often_as_wanted(spark):
    sizes = [4 if i % 2 else 64 for i in range(1200)]
    rows = [(i, "w " * n, "abc"[i % 3]) for i, n in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    seeds, taken = 5, Counter()
    for seed in range(seeds):
        for r in mixing.mix_report(docs, seed=seed).collect():
            taken[r.doc_id] += r.copies
            assert 0 <= r.copies <= 3
    plan, _ = mixing.sampling_plan(docs)
    pace = {r["_source"]: r.pace for r in plan.collect()}
    for source in "abc":
        for size in (4, 64):
            ids = [i for i, _, s in rows if s == source and sizes[i] == size]
            wanted = min(3, pace[source] * 2 ** (0.25 * {4: 2, 64: 6}[size]))
            assert sum(taken[i] for i in ids) / len(ids) / seeds == pytest.approx(wanted, abs=0.12)
    assert pace["a"] > pace["c"] and len({round(p, 3) for p in pace.values()}) == 3


@pytest.mark.parametrize("weights", [(5.0, 2.0, 1.0), (1000.0, 1.0, 1.0)])
def test_targets_hold_at_the_limit_too(spark, weights):
    rows = [(i, "w " * (i % 50), "abc"[i % 3]) for i in range(900)] + [(900, None, "a"), (901, "", None), (902, "w", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_report(docs, weights=weights)
    for r in found.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect():
        assert abs(r.taken - r.target) <= 25 and r.target <= 3 * r.source_size
    assert found.filter("taken > 3 * size").isEmpty() and found.count() == len(rows)
