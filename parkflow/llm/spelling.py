"""Spelling variants of a corpus's words, found over a reduced alphabet.

Letters are dealt to a few symbols, so the vocabulary shrinks to far fewer reduced words. Words one edit
apart have reduced words that are equal or one edit apart. The neighbourhoods of the reduced words are
generated and joined with the reduced vocabulary, and the original words of what meets are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = "[A-Za-zÀ-ÿ]+"
SYMBOLS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
LEAST_LENGTH = 7


def lower_ascii(text: Column) -> Column:
    """A to Z lower-cased, all other letters as they are."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words_with_slips(docs: DataFrame, one_in: int) -> DataFrame:
    """Every word of the documents (doc_id, text); one in `one_in` different words of a document lacks a letter.

    Which word slips and where follows from a checksum of the document's id and the word.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run")).select("doc_id", lower_ascii(F.col("run")).alias("run"))
    check = runs.withColumn("check", F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("run")).cast("binary")))
    at = (F.col("check") % F.char_length("run")).cast("int")
    cut = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.char_length("run")))
    return check.select(F.when(F.col("check") % one_in == 0, cut).otherwise(F.col("run")).alias("word"))


def letter_symbols(words: DataFrame, symbols: int) -> tuple[str, str]:
    """The letters of the vocabulary and the symbol of each, so that symbols are about equally frequent.

    Only one count a letter comes to the driver.
    """
    counts = words.select(F.explode(F.split("word", "")).alias("letter")).where("letter != ''").groupBy("letter").count().collect()
    load, dealt = [0] * symbols, {}
    for letter, n in sorted(counts, key=lambda row: (-row["count"], row["letter"])):
        least = load.index(min(load))
        dealt[letter], load[least] = SYMBOLS[least], load[least] + n
    return "".join(dealt), "".join(dealt.values())


def neighbourhood(reduced: Column, symbols: int) -> Column:
    """Reduced words one edit from a reduced word, and the word itself.

    Pairs of words are sought once: a missing symbol from the longer word, a replaced one from the word
    with the lower symbol.
    """
    def edits(i: Column) -> Column:
        before, after, own = F.substring(reduced, F.lit(1), i - 1), F.substring(reduced, i + 1, F.char_length(reduced)), F.substring(reduced, i, F.lit(1))
        higher = F.filter(F.array(*[F.lit(s) for s in SYMBOLS[:symbols]]), lambda s: s > own)
        return F.concat(F.array(F.concat(before, after)), F.transform(higher, lambda s: F.concat(before, s, after)))

    return F.array_distinct(F.concat(F.array(reduced), F.flatten(F.transform(F.sequence(F.lit(1), F.char_length(reduced)), edits))))


def near_words(words: DataFrame, vocabulary: int) -> DataFrame:
    """(word, other) for all pairs of words that differ by one inserted, deleted or replaced letter, both ways round."""
    # So many symbols that the reduced words of the least length are about a quarter of the vocabulary.
    symbols = min(len(SYMBOLS), max(3, math.ceil((vocabulary / 4) ** (1 / LEAST_LENGTH))))
    reduced = words.select("word", F.translate("word", *letter_symbols(words, symbols)).alias("reduced"))
    asked = reduced.select("reduced").distinct().select(F.col("reduced").alias("left"), F.explode(neighbourhood(F.col("reduced"), symbols)).alias("reduced"))
    met = asked.join(reduced.select("reduced").distinct(), "reduced").select("left", F.col("reduced").alias("right"))
    pairs = (met.join(reduced.select(F.col("reduced").alias("left"), "word"), "left")
             .join(reduced.select(F.col("reduced").alias("right"), F.col("word").alias("other")), "right")
             .where("(left != right or word < other) and levenshtein(word, other, 1) = 1").select("word", "other"))
    return pairs.select(F.explode(F.array(F.struct("word", "other"), F.struct(F.col("other").alias("word"), F.col("word").alias("other")))).alias("p")).select("p.*")


def spelling_forms(words: DataFrame, folder: str, least_count: int = 2, times: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n of every different word of `words` (one row per occurrence, column word).

    Words have at least seven letters and `least_count` occurrences (n). n_near words are one letter away. The most
    frequent of them (of equals the first) is the word's form, if it occurs `times` times as often. root follows
    the forms to the last. Null words are left out. `folder` must be new and shared by all executors; tables go there.
    """
    spark = words.sparkSession

    def saved(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counted = saved(words.where(F.char_length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "words")
    near = near_words(counted, counted.count()).join(counted.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("order"), "other")).alias("best"))
    found = counted.join(best, "word", "left")
    close = F.coalesce(-F.col("best.order") >= times * F.col("n"), F.lit(False))
    forms = saved(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(close, F.col("best.other")).alias("form"),
                               F.when(close, -F.col("best.order")).alias("form_n")), "forms")

    # Each step doubles how far a word has followed its forms. Every form is far more frequent than the word, so few steps do.
    roots, step = saved(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(onward, "root", "left")
        step += 1
        roots = saved(moved.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{step}")
        if roots.where("moved").isEmpty():
            break
    return forms.join(roots.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
