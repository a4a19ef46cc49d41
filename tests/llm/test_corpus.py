"""Corpus operators against brute force on small made-up rows, odd ones included."""

import hashlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from channelscope.llm import (
    decontamination,
    exact_dedup,
    language_id,
    markov_model,
    mixing,
    near_dedup,
    personal_data,
    substring_dedup,
    toxicity,
    web_archive,
)
from channelscope.llm.components import connected_components
from channelscope.session import checkpoint_root

WORDS = np.random.default_rng(1).choice(list("abcdefghijklmnopqrstuvwxyz"), (400, 4))
LONG = " ".join("".join(w) for w in WORDS)
TEXTS = [None, "", " \n", "Same Text", "same text", "same texT", "ß É", "x" * 20_000, "X" * 20_000, LONG, LONG + " end", LONG.upper()]
SCHEMA = "doc_id long, text string, source string, name string"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, [None, "a", "b"][i % 3], "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "same text", "a", None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_groups_match_normalised_texts(documents):
    found = exact_dedup.exact_groups(documents, block_characters=700).collect()
    rows = documents.select("doc_id", "text").collect()
    plain = {(r.doc_id, r.text): (r.text or "").encode().lower() for r in rows}
    expected = []
    for r in rows:
        group = [q.doc_id for q in rows if plain[q.doc_id, q.text] == plain[r.doc_id, r.text]]
        sha = hashlib.sha256(plain[r.doc_id, r.text]).hexdigest()
        expected.append((r.doc_id, max(i for i in group if i is not None), len(group), sha))
    order = lambda row: (row[0] is None, row)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=order) == sorted(expected, key=order)


def test_colliding_fingerprints_are_replaced(documents):
    def weak(block, attempt):
        return (F.length(block), F.lit(0)) if attempt == 0 else exact_dedup.wide_fingerprint(block, attempt)

    strong = exact_dedup.exact_groups(documents).select("doc_id", "keep_id")
    assert exact_dedup.exact_groups(documents, fingerprint=weak).select("doc_id", "keep_id").exceptAll(strong).isEmpty()


def test_one_of_each_exact_group_stays(documents):
    kept = exact_dedup.drop_exact_copies(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 5, 6, 8, 10, 11]


def test_near_links_reach_every_pair_within_four_bits(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(-(2**63), 2**63 - 1, 20)
    points = {int(c) for c in centres}
    for c in centres[:10]:
        for _ in range(12):
            flips = rng.choice(64, rng.integers(1, 7), replace=False)
            points.add(int(np.int64(c) ^ np.bitwise_xor.reduce(np.left_shift(np.int64(1), flips))))
    points = sorted(points)
    roots = {p: p for p in points}
    for _ in points:
        for a in points:
            for b in points:
                if ((a ^ b) & 2**64 - 1).bit_count() <= 4:
                    roots[a] = roots[b] = min(roots[a], roots[b])
        if all(roots[a] == roots[b] for a in points for b in points if ((a ^ b) & 2**64 - 1).bit_count() <= 4):
            break
    links = near_dedup.near_links(spark.createDataFrame([(p,) for p in points], "simhash long"))
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert {p: found.get(p, p) for p in points} == roots


def test_repeated_passages_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [" ".join(rng.choice(list("abcdefgh"), 120)) for _ in range(3)]
    texts = [None, "", "w " * 34, "w " * 36, "ab cd " * 40, base[0], "k " * 20 + base[0][20:160], base[1] + " " + base[1], base[2]]
    found = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    words = [(t or "").split() for t in texts]
    seen = [tuple(w[p : p + 35]) for w in words for p in range(len(w) - 34)]
    for i, w in enumerate(words):
        gone = {q for p in range(len(w) - 34) if seen.count(tuple(w[p : p + 35])) > 1 for q in range(p, p + 35)}
        assert found[i].kept_text == " ".join(x for q, x in enumerate(w) if q not in gone)
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone))


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i % 40), f"s{i % 5}" if i % 7 else None, "") for i in range(2000)]
    report = mixing.mix_report(spark.createDataFrame(rows, SCHEMA))
    for r in report.groupBy("target", "source_size").agg(F.sum("taken").alias("taken")).collect():
        assert abs(r.taken - r.target) <= 40 and r.target <= 3 * r.source_size
    assert report.filter("taken > 3 * size").isEmpty()


def test_other_values_in_a_benchmark_template_are_found(spark):
    item = "Once Tom buys 7 apples and gives Anna 3 km of rope, how many apples does Tom have left?"
    texts = [item, item.replace("Tom", "Bob").replace("7", "12"), item[::-1], "", None, item.replace("does Tom", "does Eve")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.verbatim for r in decontamination.benchmark_leaks(docs, bench).collect()}
    assert found == {(0, 1): True, (1, 1): False}


def test_benchmark_items_are_found_with_other_names_and_case(spark):
    names = "Mary has 5 apples. Tom has 3 apples. How many apples do they have together?"
    inside = "Once Tom buys apples and gives Anna some rope, how many apples does Tom have left?"
    texts = [
        names,
        names.replace("Mary", "Anna").replace("Tom", "Bob").replace("5", "8"),
        f"A riddle, {names.replace('Mary', 'Anna')}",
        inside.lower(),
        inside.upper(),
        "Mary has 5 pears. Tom likes them. How many do they eat?",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, names), (2, inside)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.coverage, r.verbatim) for r in decontamination.benchmark_leaks(docs, bench).collect()}
    assert found == {(0, 1): (1, True), (1, 1): (1, False), (2, 1): (1, False), (3, 2): (1, True), (4, 2): (1, True)}


def test_short_benchmark_items_are_found_inside_documents(spark):
    bench = [(1, "What is love?"), (2, "Which river flows through Cologne?"), (3, "Why?"), (4, "Who is Tom?")]
    texts = ["They asked, What is love? Nobody knew.", "please say Which river flows through Bonn? Thanks", "Nobody knows why. He is Bob.", "why", "so who is Bob then"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame(bench, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 2), (3, 3), (4, 4)]


def test_personal_data(spark):
    # Made-up contact and card data.
    text = "é mail a@b.c_x@d.e 1.2.3.4 256.1.1.1 card 4111 1111 1111 1111 +1 (017) 555-7713 GB82 WEST 1234 5698 7654 32"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "1" * 30_000 + "a" * 50_000)], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.personal_data_report(rows).collect()}
    kinds = [(k, text[int(a) : int(b)]) for k, a, b in (s.split(":") for s in found[1].spans.split(","))]
    assert ("iban", "GB82 WEST 1234 5698 7654 32") in kinds and ("email", "_x@d.e") in kinds
    assert [found[1][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [2, 1, 1, 1]
    assert found[2].spans == found[3].spans == ""


def test_context_words_announce_lists_and_may_follow(spark):
    # Made-up phone and identity numbers.
    ids = [f"{100 + i}-45-{6000 + i}" for i in range(30)]
    texts = {
        "phones: 555-123-4567, 555-123-4568": 2,
        "555-123-4567 (mobile)": 1,
        "SSN " + ", ".join(ids[:-1]) + " and " + ids[-1]: 30,
        ", ".join(ids) + " are the SSN of all": 30,
        "555-123-4567, 555-123-4568": 0,
        "SSN 100-45-6000. " + "Nothing of that sort is meant by the part number " + "100-45-6001": 1,
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.personal_data_report(rows).collect()}
    assert [len(found[i].split(",")) if found[i] else 0 for i in range(len(texts))] == list(texts.values())
    text = list(texts)[3]
    assert [text[int(a) : int(b)] for _, a, b in (s.split(":") for s in found[3].split(","))] == ids


def test_pages_come_back_from_their_archives(spark, tmp_path):
    pages = [(i, f"http://www.h{i % 3}.example/p{i % 7}", f"<p>{i % 11}</p>") for i in range(60)] + [(60, None, None), (61, "http://[x", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = f"file://{tmp_path}"
    index = web_archive.write_index(web_archive.write_archives(frame, folder), folder, block_captures=4)
    found = {r.page_id: r for r in web_archive.look_up(frame.select("url"), index, folder).collect()}
    for page, _, html in pages:
        first = min(p for p, _, h in pages if (h or "") == (html or ""))
        assert found[page].payload_bytes == len(html or "")
        assert (found[page].record_type, found[page].refers_to) == (("response", None) if first == page else ("revisit", first))


def test_models_learn_and_take_odd_rows(spark):
    rng = np.random.default_rng(4)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "der"]}
    # Made-up texts: one insult stands in every toxic one.
    rows = []
    for i in range(400):
        lang = "aa" if i % 2 else "bb"
        words = ["".join(rng.choice(syllables[lang], 3)) for _ in range(20)]
        rows.append((i, " ".join(words + ["blockhead"] * (i % 5 == 0)), lang, int(i % 5 == 0)))
    taught = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    asked = spark.createDataFrame([(1, "kalomi mikalo b-lockhead"), (2, "ungschder"), (3, None), (4, "12 !")], "doc_id long, text string")
    languages = language_id.identify_languages(asked, language_id.train_language_model(taught), keep=("doc_id",))
    assert {r.doc_id: r.lang_pred for r in languages.collect()} == {1: "aa", 2: "bb", 3: "und", 4: "und"}
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(asked, toxicity.train_toxicity_model(taught), keep=("doc_id",)).collect()}
    assert scores[1] > 0.5 > 0.3 > max(scores[2], scores[3], scores[4])


def test_copies_of_a_labelled_text_are_trained_on_as_one_row(spark, monkeypatch):
    samples, fit = [], toxicity._fit
    monkeypatch.setattr(toxicity, "_fit", lambda sample: samples.append(sample) or fit(sample))
    # Made-up labelled texts.
    rows = [("you blockhead", 1)] * 300 + [("a fine day", 0), ("a fine evening", 0)]
    toxicity.train_toxicity_model(spark.createDataFrame(rows, "text string, toxic int"))
    assert sorted(samples[0]["n"]) == [1, 1, 300]


def test_likelihoods_sum_to_one():
    rng = np.random.default_rng(5)
    chain = markov_model.Chain(*(rng.dirichlet(np.ones(n), k).squeeze() if k else rng.dirichlet(np.ones(n)) for n, k in ((2, 0), (2, 2))), rng.dirichlet(np.ones(3), 2).T)
    every = [np.array([a, b, c]) for a in range(3) for b in range(3) for c in range(3)]
    assert np.isclose((10 ** markov_model.log_likelihoods(chain, every)).sum(), 1)


def test_unlabelled_documents_with_letters_stay(spark):
    rows = [(1, "plain words", None), (2, "12 !", None), (3, None, None), (4, "é", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 4]


def test_empty_tables(nothing):
    assert exact_dedup.exact_groups(nothing).isEmpty()
    assert near_dedup.near_groups(nothing).isEmpty()
    assert substring_dedup.remove_repeated_passages(nothing).isEmpty()
    assert mixing.mix_report(nothing).isEmpty()
    assert markov_model.score_texts(nothing.withColumn("taught", F.lit(True)), "taught").isEmpty()
    assert language_id.identify_languages(nothing, language_id.train_language_model(nothing.withColumn("lang", F.lit("a")))).isEmpty()


def test_stages_keep_columns_of_any_name(spark):
    extra = ["_key", "_id", "_other", "key", "id", "row", "copy", "lang"]
    rows = [(i, t, "a", *(f"{c}{i}" for c in extra)) for i, t in enumerate(["one text here", "ONE text here", "12 !", None, LONG, LONG + " end"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in extra))
    bench = spark.createDataFrame([(1, LONG)], "item_id long, text string")
    kept = {
        "exact": (exact_dedup.drop_exact_copies(docs), [1, 2, 3, 4, 5]),
        "near": (near_dedup.drop_near_copies(docs), [0, 2, 3, 4]),
        "benchmark": (decontamination.drop_contaminated(docs, bench), [0, 1, 2, 3]),
        "language": (corpus_pipeline.known_language(spark, docs, ""), [0, 1, 4, 5]),
    }
    for frame, ids in kept.values():
        assert frame.columns == docs.columns
        assert sorted(tuple(r) for r in frame.collect()) == [rows[i] for i in ids]
    assert set(mixing.mix(docs).columns) == set(docs.columns)


def test_finished_steps_leave_the_disks(spark):
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    texts = spark.createDataFrame([(i, LONG) for i in range(3)], "doc_id long, text string")
    before = set(root.glob("channelscope/*/*"))
    left = substring_dedup.remove_repeated_passages(texts)
    made = {p.parent.name for p in set(root.glob("channelscope/*/*")) - before}
    assert "repeated-starts" in made and not made & {"anchors", "windows"}
    assert [r.n_removed for r in left.collect()] == [400] * 3
