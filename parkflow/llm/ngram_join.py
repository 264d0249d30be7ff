"""Near-duplicate documents by n-gram Jaccard similarity and a token-group matrix.

1. A document can only be similar to another if 80 % of its n-grams occur elsewhere. One exchange of
   4 bytes per n-gram between blocks of documents leaves a small share of candidates.
2. Candidates with equal sets become one. Sorted by two min-hashes in turn, neighbours are compared in
   groups of bounded size, which ties most copies together.
3. What is connected is put into groups again. The matrix of n-grams and groups bounds how much a document
   can have in common with any member of a group. A document goes only to groups where that is enough,
   and only where documents are not connected yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkflow.llm.blocks import ask, deal, flags, in_order, shared_keys, to_blocks, with_answers
from parkflow.llm.memory import releasing
from parkflow.llm.text import lower, mix, rows_of, slices, span_hashes, sums, window_hashes, word_spans
from parkflow.operators.graph import components

GROUP = 256
#: An n-gram is common if more than one in so many sets has it. So the list of common ones is bounded, whatever the corpus.
COMMON = 1000


def shingles(docs: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct n-gram hashes of every document, and the offsets of each document's.

    A document with fewer words has one n-gram, the whole; one without words has none.
    """
    sets, counts = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, _, buf, offsets in slices(docs["text"]):
        buf = lower(buf)
        starts, ends, rows = word_spans(buf, offsets)
        words = span_hashes(buf, starts, ends)
        n = np.diff(rows)
        found, owner = window_hashes(words, size), rows_of(rows)
        whole = np.flatnonzero(owner[: len(found)] == owner[size - 1 :]) if len(found) else np.empty(0, np.int64)
        short = np.flatnonzero((n > 0) & (n < size))
        alone = np.array([window_hashes(words[rows[i] : rows[i + 1]], int(n[i]))[0] ^ np.uint64(n[i]) for i in short], np.uint64)
        found = np.concatenate([found[whole], alone])
        owner = np.concatenate([owner[whole], short])
        order = np.lexsort((found, owner))
        found, owner = found[order], owner[order]
        new = np.append(True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1]))[: len(found)]
        sets.append(found[new])
        counts.append(np.bincount(owner[new], minlength=len(n)))
    return np.concatenate(sets), np.cumsum(np.concatenate(counts))


def candidates(docs: DataFrame, size: int, percent: int, doc_id: str, text: str) -> DataFrame:
    """doc_id, n_shingles and, where a similar document may exist, the set, its key and two min-hashes.

    Of equal sets in a block only the first carries the set.
    """
    blocks, n = to_blocks(docs, doc_id, text)

    def distinct(docs: pa.Table):
        sets, rows = shingles(docs, size)
        keys, number, count = np.unique(sets, return_inverse=True, return_counts=True)
        return sets, rows, keys, number, count

    def questions(docs, _):
        for bucket, part in deal(distinct(docs)[2], n):
            yield bucket, (part & np.uint64(0xFFFFFFFF)).astype(np.uint32).tobytes()

    def work(docs: pa.Table, answers: dict, _: int) -> pa.Table:
        docs = in_order(docs)
        sets, rows, keys, number, count = distinct(docs)
        shared = sums((flags(deal(keys, n), answers, len(keys)) | (count > 1))[number], rows)
        sizes, seen, out = np.diff(rows), set(), []
        for i in np.flatnonzero((100 * shared >= percent * sizes) & (sizes > 0)).tolist():
            own = sets[rows[i] : rows[i + 1]]
            key = int(np.bitwise_xor.reduce(mix(own * np.uint64(2654435769))).view(np.int64))
            out.append((i, key, None if key in seen else own.tobytes(), int(own[0] >> np.uint64(1)), int(mix(own).min() >> np.uint64(1))))
            seen.add(key)
        columns = [np.full(len(sizes), None, object) for _ in range(4)]
        for i, *values in out:
            for column, value in zip(columns, values):
                column[i] = value
        return pa.table({"doc_id": docs["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), "key": pa.array(columns[0], pa.int64()),
                         "tokens": pa.array(columns[1], pa.binary()), "low": pa.array(columns[2], pa.int64()), "low2": pa.array(columns[3], pa.int64())})

    return with_answers(blocks, ask(blocks, None, questions, shared_keys, n), work, "doc_id long, n_shingles long, key long, tokens binary, low long, low2 long")


class Group:
    """The documents of one group: the union of their n-grams, and who has which."""

    def __init__(self, ids: list[int], tokens: list[bytes], percent: int):
        sets = [np.frombuffer(t, np.uint64) for t in tokens]
        self.ids, self.percent, self.sizes = ids, percent, np.array([len(s) for s in sets])
        every = np.concatenate(sets)
        order = np.argsort(every, kind="stable")
        self.member = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.union, first = np.unique(every[order], return_index=True)
        self.first = np.append(first, len(every))

    def similar(self, tokens: np.ndarray) -> np.ndarray:
        """Members similar to a set; none if too little of the set lies in the union."""
        at = np.minimum(np.searchsorted(self.union, tokens), len(self.union) - 1)
        at = at[self.union[at] == tokens]
        if 100 * len(at) < self.percent * len(tokens):
            return np.empty(0, np.int64)
        lengths = self.first[at + 1] - self.first[at]
        ends = np.cumsum(lengths)
        rows = np.arange(int(ends[-1])) + np.repeat(self.first[at] - ends + lengths, lengths)
        common = np.bincount(self.member[rows], minlength=len(self.sizes))
        return np.flatnonzero(100 * common >= self.percent * (self.sizes + len(tokens) - common))

    def links(self, ids: list[int], tokens: list[bytes]) -> list[tuple[int, int]]:
        """Links from other documents, as few as connect them in the same way."""
        parent = {i: i for i in [*self.ids, *ids]}

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = i = parent[parent[i]]
            return i

        found = []
        for i, own in zip(ids, tokens):
            for j in self.similar(np.frombuffer(own, np.uint64)).tolist():
                a, b = root(i), root(self.ids[j])
                if a != b:
                    parent[a] = b
                    found.append((i, self.ids[j]))
        return found


def _link_rows(links: list[tuple[int, int]]) -> dict:
    a, b = zip(*links) if links else ((), ())
    return {"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())}


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of a partition in runs of `size`."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        table = pa.Table.from_batches(held)
        while table.num_rows >= size:
            yield table.slice(0, size)
            table = table.slice(size)
        held = table.to_batches()
    if held:
        yield pa.Table.from_batches(held)


def common_grams(sets: DataFrame) -> np.ndarray:
    """The n-grams that more than one in COMMON sets has, in order: at most COMMON times the mean size of a set."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, n = np.unique(np.frombuffer(b"".join(batch["tokens"].to_pylist()), np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], names=["gram", "n"])

    least = sets.count() / COMMON
    found = sets.select("tokens").mapInArrow(releasing(grams), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where((F.col("n") > least) & (F.col("n") > GROUP))
    return np.sort(np.array([row["gram"] for row in found.select("gram").collect()], np.int64).view(np.uint64))


def spare_hits(size: int) -> int:
    """How many common n-grams a set of this size shows beyond the first, in the part of it that the matrix holds."""
    return size // 10


def least_hits(size: int, percent: int) -> int:
    """How many n-grams of a set the matrix shows in the group of any similar set, which may be smaller."""
    return 1 + spare_hits(-(-percent * size // 100))


def first_grams(own: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """The part of a set that the matrix holds: its first n-grams in one order for all, common ones last.

    Of two similar sets all but `percent` of each may lie outside the other, so the first n-grams that
    they share lie within that many and as many more.
    """
    often = np.isin(own, common)
    order = np.concatenate([own[~often], own[often]])
    return order[: len(own) - -(-percent * len(own) // 100) + 1 + spare_hits(len(own))]


def similar_components(docs: DataFrame, folder: str, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents link when their sets of `size`-word n-grams (A to Z lower-cased) have a Jaccard
    similarity of `percent` or more; component_id is the least doc_id reachable by links. A document
    without words has no n-grams and no links, and neither has one with a null id (component null).
    Repeated rows stay. `folder` must be new and shared by all executors; intermediate tables go there.
    """
    spark = docs.sparkSession

    def saved(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    found = saved(candidates(docs, size, percent, doc_id, text), "documents")
    first = found.where("key is not null and doc_id is not null").groupBy("key").agg(F.min("doc_id").alias("id"))
    sets = saved(found.where("tokens is not null").groupBy("key").agg(F.first("tokens").alias("tokens"), F.first("low").alias("low"), F.first("low2").alias("low2"))
                 .join(first, "key").select("id", "tokens", "low", "low2"), "sets")

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _chunks(batches, GROUP):
            ids, tokens = part["id"].to_pylist(), part["tokens"].to_pylist()
            yield pa.RecordBatch.from_pydict(_link_rows(Group(ids, tokens, percent).links(ids, tokens)))

    links = None
    for order in (("low", "low2", "id"), ("low2", "low", "id")):
        near = sets.select("id", "tokens", *order[:2]).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(releasing(neighbours), "a long, b long")
        links = near if links is None else links.unionByName(near)
    links = saved(links, "near")
    parts = components(links, f"{folder}/near-parts")

    # Sorted rows are numbered across partitions, so every group but the last is full.
    placed = sets.join(parts, "id", "left").select("id", "low", F.coalesce("component", "id").alias("part"))
    placed = saved(placed.repartitionByRange("part", "low", "id").sortWithinPartitions("part", "low", "id").select("id", "part", F.monotonically_increasing_id().alias("row")), "order")
    slot, before = F.shiftright("row", 33).alias("slot"), Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(slot).agg(F.count("*").alias("rows")).select("slot", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    numbered = placed.select("id", "part", "row", slot).join(offsets, "slot").selectExpr("id", "part", f"(offset + (row & {2**33 - 1})) div {GROUP} as group")
    only = numbered.groupBy("group").agg(F.when(F.min("part") == F.max("part"), F.min("part")).alias("only"))
    groups = saved(numbered.join(only, "group").select("group", "only", "id", "part"), "groups")
    common = common_grams(sets)

    def row_of_matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [first_grams(np.frombuffer(t.as_buffer(), np.uint64), common, percent) for t in batch["tokens"]]
            rows = pa.array(np.repeat(np.arange(len(own)), [len(t) for t in own]))
            needed = pa.array([least_hits(len(t) // 8, percent) for t in batch["tokens"].to_pylist()], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.uint64), *own]).view(np.int64)), needed.take(rows), *(batch[c].take(rows) for c in ("group", "only", "id", "part"))],
                                             names=["token", "needed", "group", "only", "id", "part"])

    tokens = (groups.join(sets.select("id", "tokens"), "id").select("group", "only", "id", "part", "tokens")
              .mapInArrow(releasing(row_of_matrix), "token long, needed int, group long, only long, id long, part long"))
    matrix = tokens.select("token", F.col("group").alias("into"), F.col("only").alias("into_only")).distinct()
    hits = tokens.join(matrix, "token").where("into < group and (into_only is null or into_only != part)").groupBy("id", "into").agg(F.count("*").alias("hits"), F.min("needed").alias("needed"))
    asked = saved(hits.where("hits >= needed").select("id", "into"), "asked")
    # A group with many questions is opened in several places.
    places = asked.groupBy("into").agg(F.ceil(F.count("*") / 2000).cast("int").alias("places"))
    questions = asked.join(places, "into").withColumn("place", F.pmod(F.xxhash64("id"), F.col("places")).cast("int")).join(sets.select("id", "tokens"), "id").select("into", "place", "id", "tokens")
    opened = (groups.withColumnRenamed("group", "into").join(places, "into").join(sets.select("id", "tokens"), "id")
              .withColumn("place", F.explode(F.sequence(F.lit(0), F.col("places") - 1))).selectExpr("into", "place", "id as member", "tokens as held"))

    def compare(members: pa.Table, others: pa.Table) -> pa.Table:
        if not members.num_rows or not others.num_rows:
            return pa.table(_link_rows([]))
        group = Group(members["member"].to_pylist(), members["held"].to_pylist(), percent)
        return pa.table(_link_rows(group.links(others["id"].to_pylist(), others["tokens"].to_pylist())))

    # Documents of one group meet once more, as their neighbours may have changed.
    def inside(members: pa.Table) -> pa.Table:
        ids, own = members["id"].to_pylist(), members["tokens"].to_pylist()
        return pa.table(_link_rows(Group(ids, own, percent).links(ids, own)))

    far = opened.groupBy("into", "place").cogroup(questions.groupBy("into", "place")).applyInArrow(compare, "a long, b long")
    mixed = groups.where("only is null").join(sets.select("id", "tokens"), "id").select("group", "id", "tokens").groupBy("group").applyInArrow(inside, "a long, b long")
    whole = components(links.unionByName(far).unionByName(mixed), f"{folder}/parts")
    named = first.join(whole, "id", "left").select("key", F.coalesce("component", "id").alias("component_id"))
    return found.join(named, "key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
