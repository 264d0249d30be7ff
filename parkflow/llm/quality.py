"""Quality rules for documents: text statistics and the perplexity of a character n-gram model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkflow.llm.blocks import ROW, with_answers
from parkflow.llm.memory import releasing, then_release
from parkflow.llm.text import NOT_SPACE, covered, lower, mix, rows_of, slices, span_hashes, sums, window_hashes, window_starts, word_spans

#: A gram is a language in 13 bits, then ORDER characters in BITS each: the first gram of a language is its number << 50.
ORDER, BITS = 5, 10
LANGUAGES = 1 << 13
#: Losses travel as one byte each, in steps of 0.06 nats.
STEP = 0.06
BLOCK_BYTES = 32 << 20
#: Small slices keep the arrays in memory that is used again.
SLICE_BYTES = 1 << 19
#: Distinct grams that a task gathers before it sends them.
GATHERED = 2_000_000
_SYMBOL = np.array([chr(b) in "#*$%&|<>" for b in range(256)])
#: White space reads as a space, digits as 0.
_PLAIN = np.array([32 if b <= 32 else 48 if 48 <= b <= 57 else b for b in range(256)], np.uint8)


def text_statistics(buf: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each row."""
    starts, ends, rows = word_spans(buf, offsets)
    chars = sums(NOT_SPACE[buf] & ((buf & 0xC0) != 0x80), offsets)
    lines, line_ends, line_rows = word_spans(buf, offsets, np.arange(256) != 10)
    full = np.searchsorted(starts, lines) < np.searchsorted(starts, line_ends)
    owner = rows_of(line_rows)[full]
    key = span_hashes(buf, lines[full], line_ends[full]) ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    again = order[1:][key[order[1:]] == key[order[:-1]]]
    at = window_starts(rows, 3)
    key = window_hashes(span_hashes(buf, starts, ends), 3)[at] if len(at) else np.empty(0, np.uint64)
    key = key ^ mix(rows_of(rows)[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return [np.diff(rows), chars, sums(_SYMBOL[buf], offsets), np.bincount(owner[again], minlength=len(offsets) - 1), sums(covered(len(starts), at[twice], 3), rows)]


def characters(buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number below 1024 for each character, and the offsets of each row's characters.

    ASCII characters, lower-cased, keep their codes. All others share the numbers from 128 on, by their
    code point, so that the letters of one alphabet stay apart.
    """
    buf = _PLAIN[lower(buf)]
    at = np.flatnonzero((buf & 0xC0) != 0x80)
    code = buf[at].astype(np.uint64)
    wide = np.flatnonzero(code >= 128)
    if len(wide):
        first, padded = code[wide].astype(np.int64), np.concatenate([buf, np.zeros(3, np.uint8)]).astype(np.int64)
        point = np.where(first >= 0xF0, first & 7, np.where(first >= 0xE0, first & 15, first & 31))
        for k, least in ((1, 0), (2, 0xE0), (3, 0xF0)):
            point = np.where(first >= least, point << 6 | padded[at[wide] + k] & 63, point)
        code[wide] = 128 + point % ((1 << BITS) - 128)
    return code, np.searchsorted(at, offsets)


def grams(buf: np.ndarray, offsets: np.ndarray, languages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ORDER characters within a row, and the offsets of each row's runs."""
    code, rows = characters(buf, offsets)
    at = window_starts(rows, ORDER)
    gram = np.zeros(max(0, len(code) - ORDER + 1), np.uint64)
    for k in range(ORDER if len(gram) else 0):
        gram = gram << np.uint64(BITS) | code[k : k + len(gram)]
    per_row = np.maximum(np.diff(rows) - ORDER + 1, 0)
    return gram[at] | np.repeat(languages.astype(np.uint64), per_row) << np.uint64(ORDER * BITS), np.concatenate([[0], np.cumsum(per_row)])


def distinct_grams(texts: pa.ChunkedArray | pa.Array, languages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct grams of all texts, and how often each occurs."""
    found = []
    for lo, hi, buf, offsets in slices(texts, SLICE_BYTES):
        found.append(np.unique(grams(buf, offsets, languages[lo:hi])[0], return_counts=True))
        # Slices share most grams, so what is held stays near the number of distinct ones.
        if sum(len(k) for k, _ in found[1:]) > max(GATHERED // 4, len(found[0][0])):
            found = [merged(found)]
    return merged(found)


def merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Several counts of grams as one."""
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    keys, number = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
    return keys, np.bincount(number, np.concatenate([n for _, n in found]), len(keys)).astype(np.int64)


def packed(ordered: np.ndarray) -> bytes:
    """Ordered grams in about 2.5 bytes each: how many there are, then their compressed differences, all first bytes before all second ones."""
    steps = np.diff(ordered, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
    return len(ordered).to_bytes(8, "little") + pa.compress(steps.T.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: pa.Buffer) -> np.ndarray:
    """The grams that `packed` made smaller."""
    n = packed_size(data)
    steps = np.frombuffer(pa.decompress(data[8:], 8 * n, codec="zstd"), np.uint8).reshape(8, n)
    return np.cumsum(np.ascontiguousarray(steps.T).view(np.uint64).ravel(), dtype=np.uint64)


def packed_size(data: pa.Buffer) -> int:
    """How many grams `packed` put there."""
    return int.from_bytes(data[:8].to_pybytes(), "little")


def count_grams(rows: DataFrame) -> DataFrame:
    """gram and n over all rows of text and language; a task sends a gram once per GATHERED distinct ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            found.append(distinct_grams(batch["text"], batch["language"].to_numpy()))
            if len(found) > 1 and sum(len(k) for k, _ in found) > GATHERED:
                found = [merged(found)]
                if len(found[0][0]) > GATHERED // 2:
                    yield pa.RecordBatch.from_pydict({"gram": found[0][0].astype(np.int64), "n": found[0][1]})
                    found = []
        keys, n = merged(found)
        yield pa.RecordBatch.from_pydict({"gram": keys.astype(np.int64), "n": n})

    return rows.select("text", "language").mapInArrow(releasing(run), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _without_first(order: int) -> F.Column:
    """The gram of the next lower order: the same language and characters, but for the first character."""
    low = BITS * (order - 1)
    return F.shiftleft(F.shiftright("gram", BITS * order), low).bitwiseOR(F.col("gram").bitwiseAND(F.lit((1 << low) - 1)))


def probabilities(counts: DataFrame, lower: DataFrame | None, order: int) -> DataFrame:
    """gram, p and q of one order of the model, given those of the next lower order.

    Grams hardly compress, so each shuffle carries a gram's characters once; what follows from them is worked out after it.
    """
    rows = counts.withColumn("language", F.shiftright("gram", BITS * order))
    # At most LANGUAGES rows.
    discounts = rows.groupBy("language").agg(*[F.greatest(F.count_if(F.col("n") == k), F.lit(1)).alias(f"n{k}") for k in (1, 2, 3, 4)]) \
        .withColumn("y", F.expr("n1 / (n1 + 2 * n2)")) \
        .selectExpr("language", "array(0D, greatest(0.1D, least(0.9D, 1 - 2 * y * n2 / n1)), greatest(0.1D, least(1.8D, 2 - 3 * y * n3 / n2)), greatest(0.1D, least(2.7D, 3 - 4 * y * n4 / n3))) as taken")
    context = Window.partitionBy("context")
    rows = rows.join(F.broadcast(discounts), "language") \
        .selectExpr(f"shiftright(gram, {BITS}) as context", f"gram & {(1 << BITS) - 1} as last", "n", "taken[cast(least(n, 3) as int)] as d", "taken[cast(least(n - 1, 3) as int)] as e") \
        .withColumns({"total": F.sum("n").over(context), "given": F.sum("d").over(context)}) \
        .selectExpr(f"shiftleft(context, {BITS}) | last as gram", "n", "d", "e", "total", "given")
    if lower is None:
        rows = rows.withColumns({"lower_p": F.lit(1 / (1 << BITS)), "lower_q": F.lit(1 / (1 << BITS))})
    else:
        rows = rows.join(lower.selectExpr("gram as shorter", "p as lower_p", "q as lower_q"), _without_first(order) == F.col("shorter"))
    return rows.withColumn("below", F.expr("if(n = 1, lower_q, lower_p)")).selectExpr(
        "gram", "(n - d + given * lower_p) / total as p",
        "greatest(1e-9D, if(total = 1, below, (n - 1 - e + (given - d + e) * below) / greatest(total - 1, 1))) as q")


def kneser_ney(counts: DataFrame, folder: str) -> DataFrame:
    """gram and p, q of an interpolated modified Kneser-Ney model for every counted gram.

    p is the probability of the last character after those before it; q is the same with one occurrence
    of the gram left out, so that a text is not judged by itself. Lower orders count the distinct
    characters in front instead of occurrences. Each order takes a discount off counts of 1, 2 and more,
    estimated per language from how many counts of 1 to 4 there are, and gives it to the next lower order.
    A context has at most 1024 followers, so no window or join is skewed. Every order is written to `folder`.
    """
    spark = counts.sparkSession
    counts.write.parquet(f"{folder}/counts-{ORDER}")
    for order in range(ORDER, 1, -1):
        spark.read.parquet(f"{folder}/counts-{order}").groupBy(_without_first(order).alias("gram")).agg(F.count("*").alias("n")).write.parquet(f"{folder}/counts-{order - 1}")
    for order in range(1, ORDER + 1):
        lower = spark.read.parquet(f"{folder}/model-{order - 1}") if order > 1 else None
        probabilities(spark.read.parquet(f"{folder}/counts-{order}"), lower, order).write.parquet(f"{folder}/model-{order}")
    return spark.read.parquet(f"{folder}/model-{ORDER}")


STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Logarithms of the perplexity per character and per word.
LOSSES = ["log_perplexity", "word_log_perplexity"]


def _text_key(text: str) -> F.Column:
    return F.unhex(F.md5(F.col(f"`{text}`")))


def _language(lang: str) -> F.Column:
    return (F.crc32(F.coalesce(F.col(f"`{lang}`"), F.lit("und"))) % LANGUAGES).cast("int")


def measure(docs: DataFrame, folder: str, doc_id: str, text: str, lang: str) -> DataFrame:
    """doc_id, the statistics, both log-perplexities, base_failed, language and text_key (equal for equal texts) of every document.

    The model lies in sorted arrays, in buckets of grams. Blocks of documents ask the buckets for their
    distinct grams, so no task needs the whole model.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"), _language(lang).alias("language"), _text_key(text).alias("text_key"))
    n = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    # An odd number, so that a gram's bucket depends on all of its characters.
    buckets = n // 4 * 2 + 1
    model = kneser_ney(count_grams(rows), folder).selectExpr(f"cast(gram % {buckets} as int) as bucket", "gram", f"cast(least(round(-ln(q) / {STEP}), 255) as int) as loss") \
        .groupBy("bucket").agg(F.sort_array(F.collect_list(F.struct("gram", "loss"))).alias("x")).selectExpr("bucket", "x.gram as grams", "x.loss as losses")
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(n)).cast("int"))

    def ask(key: tuple[pa.Scalar, ...], docs: pa.Table) -> pa.Table:
        keys, _ = then_release(distinct_grams, docs["text"], docs["language"].to_numpy())
        bucket = keys % np.uint64(buckets)
        asked = [(b, packed(keys[bucket == b])) for b in np.unique(bucket).tolist()]
        return pa.table({"block": pa.array([key[0].as_py()] * len(asked), pa.int32()), "bucket": pa.array([b for b, _ in asked], pa.int32()), "payload": pa.array([k for _, k in asked], pa.binary())})

    def answer(key: tuple[pa.Scalar, ...], asked: pa.Table, model: pa.Table) -> pa.Table:
        known, losses = (model[c].combine_chunks().flatten().to_numpy() for c in ("grams", "losses"))
        found = []
        for payload in asked["payload"]:
            at = np.searchsorted(known, unpacked(payload.as_buffer()).view(np.int64))
            found.append(payload.as_py() + losses[at].astype(np.uint8).tobytes())
        return asked.set_column(2, "payload", pa.array(found, pa.binary()))

    def judge(docs: pa.Table, answers: dict, _: int) -> pa.Table:
        # An answer repeats the question and adds one byte for each gram.
        found = [(p, len(p) - packed_size(p)) for p in answers.values()]
        keys = np.concatenate([np.empty(0, np.uint64), *(unpacked(p[:end]) for p, end in found)])
        losses = np.concatenate([np.empty(0, np.uint8), *(np.frombuffer(p[end:], np.uint8) for p, end in found)])
        order = np.argsort(keys)
        keys, losses, languages, parts = keys[order], losses[order] * STEP, docs["language"].to_numpy(), []
        for lo, hi, buf, offsets in slices(docs["text"], SLICE_BYTES):
            gram, at = grams(buf, offsets, languages[lo:hi])
            statistics, loss = text_statistics(buf, offsets), sums_of(losses[np.searchsorted(keys, gram)], at)
            parts.append([*statistics, loss / np.maximum(np.diff(at), 1), loss / np.maximum(statistics[0], 1)])
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.empty(0)] * 7
        return pa.table([docs["doc_id"], *(pa.array(c.astype(np.int64)) for c in columns[:5]), *(pa.array(c, pa.float64()) for c in columns[5:]), docs["language"], docs["text_key"]],
                        names=["doc_id", *STATISTICS, *LOSSES, "language", "text_key"])

    answers = blocks.groupBy("block").applyInArrow(ask, ROW).groupBy("bucket").cogroup(model.groupBy("bucket")).applyInArrow(answer, ROW)
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = [f"doc_id {kind}", *(f"{c} long" for c in STATISTICS), *(f"{c} double" for c in LOSSES), "language int", "text_key binary"]
    measured = with_answers(blocks, answers, judge, ", ".join(schema))
    return measured.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))


def sums_of(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the fractional values of each row."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _judged(docs: DataFrame, folder: str, spread: float, doc_id: str, text: str, lang: str) -> DataFrame:
    measure(docs, f"{folder}/model", doc_id, text, lang).write.parquet(f"{folder}/measured")
    rows = docs.sparkSession.read.parquet(f"{folder}/measured")
    # Rounded values keep the exact quartiles small at any number of documents.
    near = {c: F.round(c, 3) for c in LOSSES}
    texts = rows.where("not base_failed").groupBy("language", "text_key").agg(*[F.min(x).alias(c) for c, x in near.items()])
    # At most LANGUAGES rows.
    bands = texts.groupBy("language").agg(*[F.percentile(c, F.array(F.lit(0.25), F.lit(0.75))).alias(f"{c}_quartiles") for c in LOSSES])
    kept = ~F.col("base_failed")
    for c, x in near.items():
        low, high = F.col(f"{c}_quartiles")[0], F.col(f"{c}_quartiles")[1]
        kept &= x.between(low - spread * (high - low), high + spread * (high - low))
    return rows.join(F.broadcast(bands), "language", "left").withColumn("kept", kept).drop(*[f"{c}_quartiles" for c in LOSSES])


def quality_report(docs: DataFrame, folder: str, spread: float = 3.0, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Text statistics, perplexity and verdict of every document.

    base_failed: fewer than 50 words, or more than half of the words in repeated 3-word windows. Of the
    others, kept are those whose log-perplexity, per character and per word, lies in their language's
    bands: `spread` interquartile ranges beyond the quartiles of all distinct texts that pass the base
    rules, so copies do not narrow them. Both ends reject: too odd, and too regular (lists, for one,
    are easy to foretell). The model is trained on the documents themselves.
    Null texts have no words; a null language is one of its own. Repeated rows stay.
    `folder` must be new and shared; the model and the statistics are written there.
    """
    return _judged(docs, folder, spread, doc_id, text, lang).drop("language", "text_key")


def keep_good(docs: DataFrame, folder: str, spread: float = 3.0, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents that `quality_report` keeps, with their own columns. A verdict holds for all equal texts of a language."""
    bad = _judged(docs, folder, spread, doc_id, text, lang).where("not kept").select("text_key", "language").distinct()
    rows = docs.where(F.col(f"`{text}`").isNotNull()).select(F.struct("*").alias("document"), _text_key(text).alias("text_key"), _language(lang).alias("language"))
    return rows.join(bad, ["text_key", "language"], "left_anti").select("document.*")
