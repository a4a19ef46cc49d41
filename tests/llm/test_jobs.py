"""The corpus jobs over the odd tables and over empty ones, against plain Python."""

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict
from math import log10

import pytest
import xxhash

from channelscope.llm import jobs
from channelscope.llm.common import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(UPPER))


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def documents(spark, root):
    return {r.doc_id: r for r in read_table(spark, root, "documents").collect()}


@pytest.fixture(scope="module")
def nowhere(spark, root, tmp_path_factory):
    """A folder with the same tables without rows."""
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "pages", "benchmark", "labels"):
        read_table(spark, root, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_exact_duplicates(spark, root, documents):
    groups = defaultdict(list)
    for i, r in documents.items():
        groups[(r.text or "").translate(UPPER)].append(i)
    expected = {
        i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    found = jobs.exact_duplicates(spark, root).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected and len(found) == len(expected)


def test_near_duplicates(spark, root, documents):
    prints = {}
    for i, r in documents.items():
        w = words(r.text)
        hashes = [xxhash.xxh64_intdigest(" ".join(w[k : k + 4]).encode(), 42) for k in range(max(1, len(w) - 3))] if w else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    found = {r.doc_id: r for r in jobs.near_duplicates(spark, root).collect()}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    smallest = dict(zip(prints, prints))
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if smallest[a] != smallest[b]:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
                changed = True
    assert {i: r.component_id for i, r in found.items()} == smallest


def test_document_languages(spark, root, documents):
    found = {r.doc_id: r for r in jobs.document_languages(spark, root).collect()}
    assert all(found[i].held_out == (fold(i, 4) == 2) and 0 <= found[i].score <= 1 for i in documents)
    lettered = {i for i, r in documents.items() if any(c.isalpha() for c in r.text or "")}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == set(documents) - lettered
    asked = [i for i in lettered if found[i].held_out and documents[i].lang]
    assert sum(found[i].lang_pred == documents[i].lang for i in asked) > 0.95 * len(asked)


def test_archived_pages(spark, root):
    pages = {r.page_id: (r.html or "").encode() for r in read_table(spark, root, "pages").collect()}
    first = {}
    for page in sorted(pages):
        first.setdefault(pages[page], page)
    found = jobs.archived_pages(spark, root).collect()
    assert len(found) == len(pages)
    for r in found:
        html = pages[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(html), base64.b32encode(hashlib.sha1(html).digest()).decode())
        expected = ("response", None) if first[html] == r.page_id else ("revisit", first[html])
        assert (r.record_type, r.refers_to) == expected


def test_language_model_scores(spark, root, documents):
    tokens = {i: [*words(r.text), None] for i, r in documents.items()}
    uses = Counter(w for i, t in tokens.items() if fold(i, 10) for w in t)
    total, distinct = sum(uses.values()), len(uses)
    better = []
    for r in jobs.language_model_scores(spark, root).collect():
        t = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(r.doc_id, 10) == 0, len(t), sum(w in uses for w in t), total)
        assert r.base_score == pytest.approx(sum(log10((uses[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in t))
        better += [r.score > r.base_score] if r.held_out and len(t) > 20 else []
    assert sum(better) > 0.8 * len(better)


def test_mixed_sources(spark, root, documents):
    sizes, weights = Counter(), {}
    for r in documents.values():
        sizes[r.source] += len(words(r.text))
    for k, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or ""))):
        weights[source] = (5, 2, 1)[k % 3]
    full, before = set(), None
    while full != before:
        before = full
        free = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        share = free / sum(w for s, w in weights.items() if s not in full)
        full = full | {s for s, w in weights.items() if s not in full and w * share > 3 * sizes[s]}
    taken = Counter()
    for r in jobs.mixed_sources(spark, root).collect():
        source = documents[r.doc_id].source
        assert r.size == len(words(documents[r.doc_id].text)) and r.source_size == sizes[source] and 0 <= r.taken <= 3 * r.size
        assert r.target == pytest.approx(3 * sizes[source] if source in full else weights[source] * share)
        taken[source] += r.taken
    assert all(abs(taken[s] - (3 * sizes[s] if s in full else weights[s] * share)) < 0.05 * sizes[s] + 50 for s in sizes)


def test_document_toxicity_and_quality(spark, root, documents):
    labels = {r.doc_id: r for r in read_table(spark, root, "labels").collect()}
    found = {r.doc_id: r for r in jobs.document_toxicity(spark, root).collect()}
    assert all(found[i].held_out == (fold(i, 4) == 2) and found[i].predicted == (found[i].score >= 0.3) for i in documents)
    asked = [i for i in found if found[i].held_out and i in labels and labels[i].toxic is not None]
    assert sum(found[i].predicted == labels[i].toxic for i in asked) > 0.9 * len(asked)
    kept = {r.doc_id: r for r in jobs.document_quality(spark, root).collect()}
    good = [i for i in kept if i in labels and labels[i].quality == 1]
    assert all(kept[i].kept != kept[i].base_failed for i in good) and set(kept) == set(documents)


def test_personal_data_spans(spark, root, documents):
    def luhn(n):
        return sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(map(int, reversed(n)))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    for r in jobs.personal_data_spans(spark, root).collect():
        text = documents[r.doc_id].text or ""
        spans = [(m.start(), k, name, m.end()) for k, (name, (p, valid)) in enumerate(kinds.items()) for m in re.finditer(p, text) if valid(m[0])]
        listed = [f"{name}:{start}:{end}" for start, _, name, end in sorted(spans)]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [r[f"n_{k}"] for k in kinds] == [sum(s[2] == k for s in spans) for k in kinds] and set(listed) <= set(r.spans.split(","))


@pytest.mark.parametrize("job", [j for j in vars(jobs).values() if getattr(j, "__module__", "") == jobs.__name__ and j.__name__[0] != "_"])
def test_tables_without_rows(spark, nowhere, job):
    assert job(spark, nowhere).isEmpty()
