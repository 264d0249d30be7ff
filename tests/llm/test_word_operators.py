"""Spelling forms, collocations and near duplicates against plain Python over made-up texts with odd rows."""

import random
import re
import tracemalloc
import uuid
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from parkflow.llm.collocations import collocations, counted, different
from parkflow.llm.ngram_join import first_grams, least_hits, similar_components
from parkflow.llm.sketch_dedup import near_duplicates
from parkflow.llm.spelling import spelling_forms, words_with_slips

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, word string, block string, n long, id long"


def folder(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: few words, so that phrases repeat and words lie near each other, and copies with changes."""
    rng = random.Random(11)
    words = ["".join(rng.choice("abeé") for _ in range(rng.randint(1, 9))) for _ in range(60)] + ["Spelling", "spelling", "colour", "ELEPHANT", "elephant", "elephants"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(n))
    origin = text(200).split(" ")
    texts = [None, "", " \t ", "one", "One", ". , ;", "a b c d", "a a a a a a a a a a a a a a", "ab " * 300, "x" * 9000, text(5000), text(120)]
    texts += [" ".join("changed" if rng.random() < share else w for w in origin) for share in (0.0, 0.005, 0.01, 0.02, 0.03) for _ in range(12)]
    texts += [text(rng.randint(1, 150)) for _ in range(80)]
    found = [(i * 3, t, rng.choice(["en", "xx", None]), "w", "b", 1, 2) for i, t in enumerate(texts)]
    return [*found, found[11], (None, "no id here", "en", "w", "b", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_words_follow_their_most_frequent_neighbour(spark, docs, rows):
    n = Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(ASCII_LOWER)
            check = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            n[run[: check % len(run)] + run[check % len(run) + 1 :] if check % 5 == 0 else run] += 1
    n = {w: c for w, c in n.items() if len(w) >= 7 and c >= 2}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 3 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    found = [tuple(r) for r in spelling_forms(words_with_slips(docs, one_in=5), folder(spark), times=3).collect()]
    want = [(w, form.get(w), root(w), c, len(near[w]), n.get(form.get(w))) for w, c in n.items()]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert any(w in form and form[w] in form for w in n) or form


def test_forms_are_followed_to_the_last(spark):
    counts = {"aaaaaaa": 1, "aaaaaab": 10, "aaaaabb": 100, "aaaabbb": 1000, "zzzzzzzz": 1}
    words = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,)], "word string")
    found = {r["word"]: r for r in spelling_forms(words, folder(spark), least_count=1).collect()}
    assert {w: r["root"] for w, r in found.items()} == {w: "zzzzzzzz" if w[0] == "z" else "aaaabbb" for w in counts}
    assert found["aaaaaaa"]["form"] == "aaaaaab" and found["zzzzzzzz"]["form"] is None and found["aaaaaab"]["n_near"] == 2


def test_collocations_are_scored_exactly(spark, docs, rows):
    count, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(ASCII_LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                count[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    want = []
    for lang, f in count.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        part = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * often[q]}
        scored = []
        for p, a in often.items():
            if p not in part:
                score, _, left, right = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        want += [(lang, i, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:40], 1)]
    found = [tuple(r) for r in collocations(docs, folder(spark), top=40).collect()]
    assert len(found) > 40 and sorted(found) == sorted(want)


def test_phrases_of_a_block_take_little_memory():
    words = np.random.default_rng(5).integers(0, 300_000, 1_000_000).astype(str)
    block = pa.table({"lang": ["en"] * 1000, "text": [" ".join(text) for text in np.split(words, 1000)]})

    def traced(work, *args):
        tracemalloc.start()
        result, peak = work(*args), tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return result, peak

    (keys, n), peak = traced(different, block, 3)
    assert n.sum() == 2_997_000 and peak < 45 * n.sum()
    found, peak = traced(counted, block, 3, keys[n > 1])
    assert sum(found["n"].to_pylist()) == n[n > 1].sum() + len(words) and peak < 45 * n.sum()


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_are_those_of_all_pairs(spark, docs, rows, percent):
    sets, parent = [], list(range(len(rows)))
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                parent[root(i)] = root(j)
    least = defaultdict(list)
    for i, row in enumerate(rows):
        least[root(i)] += [] if row[0] is None else [row[0]]
    want = [(row[0], len(s), min(least[root(i)], default=None)) for i, (row, s) in enumerate(zip(rows, sets))]
    found = [tuple(r) for r in near_duplicates(docs, folder(spark), percent=percent).collect()]
    assert sorted(found, key=str) == sorted([(*w, w[0] is not None and w[0] == w[2]) for w in want], key=str)
    assert 1 < len({c for _, _, c in want}) < len(want) - 20


def test_similar_sets_show_enough_of_what_they_share():
    rng = np.random.default_rng(3)
    for _ in range(300):
        base = np.unique(rng.integers(0, 1 << 60, rng.integers(1, 200), np.uint64))
        a, b = (np.sort(rng.permutation(base)[: rng.integers(max(1, len(base) * 8 // 10), len(base) + 1)]) for _ in range(2))
        both = len(np.intersect1d(a, b))
        if 100 * both >= 80 * (len(a) + len(b) - both):
            common = np.sort(rng.permutation(base)[: len(base) // 3])
            shown = len(np.intersect1d(first_grams(a, common, 80), first_grams(b, common, 80)))
            assert shown >= max(least_hits(len(a), 80), least_hits(len(b), 80))


def test_tables_without_rows_give_tables_without_rows(spark, docs):
    none = docs.where("false")
    assert spelling_forms(words_with_slips(none, 31), folder(spark)).isEmpty()
    assert collocations(none, folder(spark)).isEmpty()
    assert near_duplicates(none, folder(spark)).isEmpty()
    assert similar_components(none, folder(spark)).isEmpty()
