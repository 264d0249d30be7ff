"""Document operators against plain Python over a small made-up corpus with odd rows."""

import hashlib
import os
import random
import re
import subprocess
import sys
import tracemalloc
import uuid
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from parkflow.llm import suffix_dedup
from parkflow.llm.decontaminate import contamination_report, remove_benchmark_spans
from parkflow.llm.encoding import TextEncoder
from parkflow.llm.jobs import tokenizer_file
from parkflow.llm.lm_scoring import cross_entropy_difference
from parkflow.llm.ngram_join import shingles, similar_components
from parkflow.llm.packing import balance, pack, pack_documents
from parkflow.llm.quality import count_grams, distinct_grams, keep_good, kneser_ney, packed, probabilities, quality_report, unpacked
from parkflow.llm.record_files import frame, id_checksums, read_token_files, unframe, write_token_files
from parkflow.llm.substring_dedup import remove_repeated_passages
from parkflow.llm.suffix_dedup import ByteRules, drop_repeated_bytes, remove_repeated_bytes, suffix_array
from parkflow.llm.token_counts import count_tokens
from parkflow.llm.url_rules import judge_urls
from parkflow.sources.tables import read_table

from sql_compare import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, block string, kept string"


def tokenizer(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def folder(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: near and exact copies, shared passages, and empty, null, short and long ones."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    text = lambda n: " ".join(word() + rng.choice(["", "", ".", "\n"]) for _ in range(n))
    origin, passage = text(150).split(" "), text(30)
    texts = [None, "", "  \n ", "one", "One", "a b c d", "ab " * 300, "x" * 9000, text(4000), "tab\there <|endoftext|> a b ▁ c"]
    texts += [" ".join(word() if rng.random() < 0.02 else w for w in origin) for _ in range(40)]
    texts += [" ".join(origin)] * 15 + [f"{text(40)} {passage} {text(20)}" for _ in range(20)] + [text(rng.randint(1, 90)) for _ in range(60)]
    rng.shuffle(texts)
    found = [(i * 3, t, rng.choice(["en", "xx", None]), "b", "k") for i, t in enumerate(texts)]
    return [*found, (None, "no id here", "en", "b", "k")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def order(row):
    return row[0] is None, row[0] or 0


def test_repeated_passages(rows, docs, empty):
    seen, want = set(), {}
    for i, text, *_ in sorted(rows, key=order):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for j in range(len(words) - 19):
            window = tuple(words[j : j + 20])
            if window in seen:
                gone[j : j + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    assert {r[0]: tuple(r[1:]) for r in remove_repeated_passages(docs).collect()} == want
    assert remove_repeated_passages(empty).count() == 0


def test_repeated_bytes(rows, docs, empty):
    first, want = {}, {}
    for i, text, *_ in sorted(rows, key=order):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for j in range(len(data) - 49):
            if first.setdefault(data[j : j + 50], i) != i:
                gone[j : j + 50] = b"\1" * 50
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(data, gone) if not g))
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in remove_repeated_bytes(docs).collect()} == want
    assert remove_repeated_bytes(empty).count() == 0
    kept = drop_repeated_bytes(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()}.items() >= {i: t for i, t, *_ in rows if not want[i][1]}.items()


def test_one_phrase_in_many_contexts_is_no_copy():
    # Made-up lines of 50 bytes: all differ, around one phrase of 41.
    lines = [f"{i // 1000:04} the same forty-one bytes are in each line {i % 1000:03}" for i in range(400_000)]
    rules = ByteRules(50, 1)
    asked = [next(rules.ask_segments(pa.table({"text": part}), {}))[1] for part in (lines[:200_000], lines[200_000:])]
    found = np.concatenate([np.frombuffer(x, np.uint8) for x in rules.judge_segments([0, 1], asked)])
    assert len(found) == len(lines) and (found != 1).all()


def test_a_short_phrase_in_many_contexts_is_not_compared():
    # Made-up lines: one phrase of 24 bytes, with other digits on both sides.
    rng = random.Random(3)
    lines = [f"{rng.getrandbits(100):030} a phrase that they share {rng.getrandbits(100):030}" for _ in range(2000)]
    rules = ByteRules(50, 1)
    asked = [next(rules.ask_segments(pa.table({"text": part}), {}))[1] for part in (lines[:1000], lines[1000:])]
    found = [x for x in rules.judge_segments([0, 1], asked) if x is not None]
    assert sum(np.count_nonzero(np.frombuffer(x, np.uint8)) for x in found) < len(lines) // 10


def test_a_common_line_before_other_texts_does_not_fill_one_suffix_array(monkeypatch):
    # Made-up texts: one line, with other words behind it in each.
    rng = random.Random(5)
    texts = ["One made-up line that all of these texts begin with.\n" + " ".join(rng.choice(["red", "tin", "oak", "sun", "map", "ice"]) for _ in range(20)) for _ in range(4000)]
    blocks, rules, sizes = [pa.table({"text": part}) for part in (texts[:2000], texts[2000:])], ByteRules(50, 64), []
    monkeypatch.setattr(suffix_dedup, "suffix_array", lambda text, depth: sizes.append(len(text)) or suffix_array(text, depth))

    def exchange(questions, judge, answers):
        asked, out = defaultdict(list), [{}, {}]
        for i, block in enumerate(blocks):
            for bucket, payload in questions(block, answers[i]):
                asked[bucket].append((i, payload))
        for bucket, rows in asked.items():
            for (i, _), found in zip(rows, judge([i for i, _ in rows], [x for _, x in rows])):
                if found is not None:
                    out[i][bucket] = found
        return out

    codes = exchange(rules.ask_segments, rules.judge_segments, [{}, {}])
    masks = exchange(rules.ask_texts, rules.judge_texts, codes)
    assert 0 < max(sizes) < 10 * len(texts)
    gone = rules.repeated(suffix_dedup.Segments(blocks[1], 50), np.arange(2000), codes[1], masks[1])
    seen, want = {t[j : j + 50] for t in texts[:2000] for j in range(len(t) - 49)}, []
    for t in texts[2000:]:
        own = {t[j : j + 50] for j in range(len(t) - 49)}
        hit = [j for j in range(len(t) - 49) if t[j : j + 50] in seen]
        want += [any(j <= k < j + 50 for j in hit) for k in range(len(t))]
        seen |= own
    assert gone.tolist() == want


@pytest.mark.parametrize("letters", [1, 2, 200])
def test_suffix_array(letters):
    text = np.random.default_rng(letters).integers(0, letters, 700).astype(np.uint8)
    found = [text[i:].tobytes()[:50].ljust(50, b"\0") for i in suffix_array(text, 50)]
    assert len(found) == 700 and found == sorted(found)


def test_similar_components(spark, rows, docs, empty):
    sets, parent = {}, {}
    for i, text, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
        parent[i] = i

    def root(i):
        return i if parent[i] == i else root(parent[i])

    ids = sorted(i for i in sets if i is not None)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    want = {i: (len(s), None if i is None else root(i)) for i, s in sets.items()}
    assert {r[0]: tuple(r[1:]) for r in similar_components(docs, folder(spark)).collect()} == want
    assert max(Counter(p for _, p in want.values()).values()) > 15
    assert similar_components(empty, folder(spark)).count() == 0


def test_shingles_do_not_depend_on_the_other_documents():
    # Made-up words; only the second table has a document of fewer words than a shingle.
    text = " ".join(f"w{i}" for i in range(50))
    alone, _ = shingles(pa.table({"text": [text]}), 5)
    both, offsets = shingles(pa.table({"text": [text, "two words"]}), 5)
    assert len(alone) == 46 and both[: offsets[1]].tolist() == alone.tolist()


def test_counting_grams_holds_only_distinct_ones():
    # Made-up text of ten letters, which has at most 100,000 runs of five.
    letters = np.random.default_rng(5).integers(97, 107, (48, 1 << 19)).astype(np.uint8)
    texts = pa.array([row.tobytes().decode() for row in letters])
    tracemalloc.start()
    keys, n = distinct_grams(texts, np.zeros(48, np.int64))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(keys) == 10**5 and n.sum() == 48 * ((1 << 19) - 4)
    assert peak < 120 << 20


def test_token_counts(rows, docs):
    import sentencepiece

    model = tokenizer("piece_bpe_32k.model")
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    want = {i: (len((t or "").encode()), len(sp.encode(t or ""))) for i, t, *_ in rows}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, model).collect()} == want


def encoded(rows, end):
    from tokenizers import Tokenizer

    own = Tokenizer.from_str(tokenizer("byte_bpe_50k.json").decode())
    return {i: np.array([*own.encode(t or "", add_special_tokens=False).ids, end], "<u4") for i, t, *_ in rows}


def test_token_files(spark, rows, docs):
    out, start, want = folder(spark), 0, {}
    for i, ids in sorted(encoded(rows, 2).items(), key=lambda x: (x[0] is not None, x[0] or 0)):
        want[i] = (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    write_token_files(docs, tokenizer("byte_bpe_50k.json"), out, end_id=2)
    for seed in (None, 5):
        assert {r[0]: tuple(r[1:]) for r in id_checksums(read_token_files(spark, out, seed)).collect()} == want


def test_finished_work_returns_its_memory(tmp_path):
    # A process of its own, as earlier tests leave free memory behind. The last array lies above the others and keeps their memory from going by itself.
    script = tmp_path / "work.py"
    script.write_text("""
import numpy as np
from parkflow.llm.memory import releasing, then_release

def held():
    with open("/proc/self/smaps_rollup") as f:
        return next(int(line.split()[1]) for line in f if line.startswith("Anonymous")) >> 10

def arrays(*_):
    return [np.ones(50_000, np.uint8) for _ in range(6000)][-1:]

before, last = held(), then_release(arrays)
print(held() - before)
before, more = held(), list(releasing(arrays)(iter([])))
print(held() - before)
""")
    out = subprocess.run([sys.executable, script], capture_output=True, text=True, check=True, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}).stdout
    assert all(int(mb) < 100 for mb in out.split()) and len(out.split()) == 2


def test_encoder_holds_a_bounded_number_of_words():
    encoder = TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    for start in range(0, 1_600_000, 200_000):
        text = np.frombuffer(" ".join(map(str, range(start, start + 200_000))).encode(), np.uint8)
        encoder.encode(text, np.array([0, len(text)]))
    assert len(encoder.keys) <= 1_200_000


def test_damaged_record():
    record = frame(b"payload")
    assert unframe(record) == b"payload"
    with pytest.raises(ValueError):
        unframe(record[:14] + b"x" + record[15:])  # one byte changed on purpose


def test_packing(rows, docs, empty):
    pieces, windows = defaultdict(dict), defaultdict(dict)
    for r in pack_documents(docs, tokenizer("byte_bpe_50k.json"), end_id=0).collect():
        pieces[r.doc_id][r.start] = r.ids
        windows[r.sequence_id][r.offset] = r.length
    assert {i: sum((p[s] for s in sorted(p)), []) for i, p in pieces.items()} == {i: ids.tolist() for i, ids in encoded(rows, 0).items()}
    for window in windows.values():
        assert sum(window.values()) <= 1024
        assert sorted(window) == np.cumsum([0, *(window[o] for o in sorted(window))])[:-1].tolist()
    assert pack_documents(empty, tokenizer("byte_bpe_50k.json"), end_id=0).count() == 0


def test_balanced_windows():
    sizes = np.random.default_rng(3).integers(1, 1000, 500).tolist()
    sums = [sum(sizes[i] for i in w) for w in balance(sizes, 40)]
    assert sum(sums) == sum(sizes) and max(sums) - min(sums) < 20


@pytest.mark.parametrize("sizes", [[], [5], [1000] * 3, [600] * 300, [1023] * 50, list(range(1, 1024, 2)), [1] * 3000])
def test_windows_hold_every_token_once(sizes):
    windows = pack(sizes, 1024)
    assert all(0 < sum(n for _, _, n in w) <= 1024 for w in windows)
    assert sorted((i, t) for w in windows for i, start, n in w for t in range(start, start + n)) == [(i, t) for i, n in enumerate(sizes) for t in range(n)]
    assert len(windows) <= 1.05 * sum(sizes) / 1024 + 2


def test_grams_travel_in_few_bytes(rows):
    texts = pa.array([r[1] for r in rows])
    grams, _ = distinct_grams(texts, np.arange(len(rows), dtype=np.int32) % 3)
    for ordered in (grams, grams[::7], grams[:1], grams[:0], np.array([0, 1, 2**63 - 1], np.uint64)):
        assert unpacked(pa.py_buffer(packed(ordered))).tolist() == ordered.tolist()
    assert len(grams) > 1000 and len(packed(grams)) < 4 * len(grams)


def test_quality(spark, rows, docs, empty):
    found = {r.doc_id: r for r in quality_report(docs, folder(spark)).collect()}
    for i, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        count = Counter(zip(words, words[1:], words[2:]))
        repeated = {k for j in range(len(words) - 2) if count[tuple(words[j : j + 3])] > 1 for k in range(j, j + 3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[i][1:6]) == want
        assert found[i].base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (found[i].kept and found[i].base_failed)
    assert quality_report(empty, folder(spark)).count() == 0


def test_odd_language_is_rejected(spark):
    rng = random.Random(1)
    plain = [" ".join(rng.choice(["river", "stone", "garden", "window", "yellow", "summer", "letter"]) + rng.choice("aeiou") for _ in range(300)) for _ in range(60)]
    noise = " ".join("".join(rng.choice("qxzjkvwpbf") for _ in range(6)) for _ in range(300))  # made-up noise
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*plain, noise])], "doc_id long, text string, lang string")
    assert [r.doc_id for r in quality_report(docs, folder(spark)).where("not kept").collect()] == [60]


def test_gram_model(spark):
    """The distributed model against the same estimates in plain Python."""
    rng = random.Random(11)
    texts = ["".join(rng.choice("ab cé") for _ in range(rng.randint(0, 60))) for _ in range(50)]
    rows = spark.createDataFrame([(t, i % 2) for i, t in enumerate(texts)], "text string, language int")
    found = {r.gram: r for r in kneser_ney(count_grams(rows), folder(spark)).collect()}
    code = lambda c: ord(c) if ord(c) < 128 else 128 + ord(c) % 896
    levels = {5: Counter((i % 2, *map(code, t[k : k + 5])) for i, t in enumerate(texts) for k in range(len(t) - 4))}
    for k in (4, 3, 2, 1):
        levels[k] = Counter((g[0], *g[2:]) for g in levels[k + 1])

    def discounts(level, language):
        n = [max(1, sum(c == k for g, c in level.items() if g[0] == language)) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        return [0, *(min(0.9 * min(k, 3), max(0.1, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3))]

    taken = {(k, x): discounts(levels[k], x) for k in levels for x in (0, 1)}
    followers = defaultdict(list)
    for level in levels.values():
        for g, n in level.items():
            followers[g[:-1]].append(n)

    def chance(g, less):
        """The probability with `less` (0 or 1) occurrences of the gram left out."""
        k = len(g) - 1
        if not k:
            return 1 / 1024
        d, n, every = taken[k, g[0]], levels[k][g], followers[g[:-1]]
        lower = chance((g[0], *g[2:]), less if n == 1 else 0)
        if sum(every) == less:
            return lower
        given = sum(d[min(x, 3)] for x in every) - d[min(n, 3)] + d[min(n - less, 3)]
        return (n - less - d[min(n - less, 3)] + given * lower) / (sum(every) - less)

    assert len(found) == len(levels[5])
    for g in levels[5]:
        number = g[0]
        for c in g[1:]:
            number = number << 10 | c
        assert found[number].p == pytest.approx(chance(g, 0)) and found[number].q == pytest.approx(max(1e-9, chance(g, 1)))


def test_random_letters_of_another_alphabet_are_rejected(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("абвгдеиклмнорст") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    texts = [" ".join(rng.choice(words) for _ in range(200)) for _ in range(60)]
    noise = " ".join("".join(rng.choice("абвгдеиклмнорст") for _ in range(rng.randint(2, 8))) for _ in range(200))  # made-up noise
    docs = spark.createDataFrame([(i, t, "bg") for i, t in enumerate([*texts, noise, None])], "doc_id long, text string, lang string")
    assert [r.doc_id for r in quality_report(docs, folder(spark)).where("not kept").orderBy("doc_id").collect()] == [60, 61]
    assert {r.doc_id for r in keep_good(docs, folder(spark)).collect()} == set(range(60))


def test_labelled_documents(spark):
    base = data_dir("sf0.1")
    verdicts = quality_report(read_table(spark, base, "documents"), folder(spark)).where("not base_failed")
    kept = {r.quality: r.share for r in verdicts.join(read_table(spark, base, "labels"), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.5


def test_domain_scores_on_unlabelled_texts(spark, empty):
    rng = random.Random(2)
    topics = [[f"{t}{i}" for i in range(60)] for t in ("law", "sea")]
    texts = [(i, " ".join(rng.choice(topics[i % 2]) for _ in range(80))) for i in range(200)]
    docs = spark.createDataFrame([*texts, (200, None)], "doc_id long, text string")
    targets = spark.createDataFrame([(i,) for i in range(0, 100, 2)], "doc_id long")
    score = {r.doc_id: r.score for r in cross_entropy_difference(docs, targets).collect()}
    assert max(score[i] for i in range(100, 200, 2)) < min(score[i] for i in range(101, 200, 2))
    assert score[200] == 0
    assert {r.score for r in cross_entropy_difference(docs, targets.limit(0)).collect()} == {0}
    assert cross_entropy_difference(empty, targets).count() == 0


def test_benchmark_hits(spark, rows, docs):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    long = next(t for _, t, *_ in rows if t and len(find(t)) == 150 or t and len(t) > 3000 and " " in t)
    items = [(1, " ".join(find(long)[3:40])), (2, "a b"), (3, None), (4, ""), (5, " ".join(find(long)[20:60])), (10, "ONE")]
    windows = defaultdict(set)
    for name, text in items:
        words = find(text)
        for j in range(len(words) - min(10, len(words)) + 1 if words else 0):
            windows[tuple(words[j : j + 10])].add(str(name))
    want = {}
    for i, text, *_ in rows:
        words, hit, names = find(text), set(), set()
        for size in {len(w) for w in windows}:
            for j in range(len(words) - size + 1):
                if found := windows.get(tuple(words[j : j + size])):
                    hit |= set(range(j, j + size))
                    names |= found
        want[i] = (len(words), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit))
    table = spark.createDataFrame(items, "item_id long, text string")
    assert {r[0]: tuple(r[1:6]) for r in contamination_report(docs, table).collect()} == want
    clean = {r.doc_id: r.text for r in remove_benchmark_spans(docs, table).collect()}
    assert all(clean[i] == t for i, t, *_ in rows if not want[i][1])
    assert not contamination_report(docs, table.limit(0)).where("contaminated").count()


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/", "block"), ("example.net", "/en/x", "block"), ("org", "", "block"), (None, "/", "block")]
    urls = ["http://example.net/en/x1?q", "https://b.A.Example.NET/en/", "http://badexample.net/en/", "http://net", "http://c.org#x", "x", None, "", "http://example.net/en/y", "http://example.network/"]
    pages = spark.createDataFrame([(i % 9, u, 1) for i, u in enumerate([*urls, urls[0]])] + [(0, urls[0], 1)], "page_id int, url string, host int")
    want = []
    for page, url, _ in pages.collect():
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        want.append((page, host, path, *(max(fits)[2:] if fits else (None, "allow"))))
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    assert sorted(map(repr, map(tuple, judge_urls(pages, table).collect()))) == sorted(map(repr, want))
    assert judge_urls(pages, table.limit(0)).where("verdict = 'allow'").count() == len(want)


def test_model_shuffles_carry_each_gram_once(spark):
    def shuffled(plan):
        own = [{plan.output().apply(i).name() for i in range(plan.output().size())}] if plan.nodeName() == "Exchange" else []
        return own + [c for i in range(plan.children().size()) for c in shuffled(plan.children().apply(i))]

    counts = spark.createDataFrame([(1 << 20 | 97 << 10 | 98, 3)], "gram long, n long")
    lower = spark.createDataFrame([(1 << 10 | 98, 0.5, 0.5)], "gram long, p double, q double")
    found = shuffled(probabilities(counts, lower, 2)._jdf.queryExecution().executedPlan().initialPlan())
    assert len(found) >= 3 and all(len(c & {"gram", "context", "shorter"}) <= 1 for c in found), found
