"""Token ids in length-delimited binary files with checksums and an offset index.

A file holds records: length (8 bytes), masked checksum of the length (4), payload, masked
checksum of the payload (4), all little-endian. The checksum is CRC-32, rotated and shifted by a
constant so that a checksum of bytes which hold checksums stays sound. A payload is the document's
id (8 bytes), a flag for a null id (1), the bytes per token (1), and the token ids. Beside each
file, `<file>.index` holds offset and payload length (8 bytes each) of every record, so records
can be read one by one in any order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkflow.llm.encoding import encoder
from parkflow.llm.text import slices

#: Document id, whether it is null, bytes per token.
_ID, _ID_BYTES = "<qBB", 10


def masked(data: bytes) -> int:
    """CRC-32 rotated right by 15 bits plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record."""
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked(size)), payload, struct.pack("<I", masked(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one record; ValueError if a checksum or the length does not fit."""
    size, check = struct.unpack_from("<QI", record)
    if masked(record[:8]) != check or len(record) != size + 16 or masked(record[12:-4]) != struct.unpack("<I", record[-4:])[0]:
        raise ValueError("damaged record")
    return record[12:-4]


def write_token_files(docs: DataFrame, tokenizer_json: bytes, folder: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the ids of all texts, each with `end_id` behind it, in ascending document order.

    Documents are dealt by ranges of their id, so file order is document order. A task writes under
    a name of its own attempt and reports it; only reported files count, so a task that runs again
    does no harm. Returns the written table of files: shard, path, n_docs, n_tokens.
    Null ids come first; a null text is empty; rows with equal ids are ordered by text.
    `folder` must be new and visible to all executors.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer_json)
        kind = np.uint16 if len(ids_of.width) <= 1 << 16 else np.uint32
        task = TaskContext.get()
        store, base = fs.FileSystem.from_uri(folder)
        path = f"{base}/tokens-{task.partitionId():06d}-{task.taskAttemptId()}"
        index, n_tokens, out = [], 0, None
        at = 0
        for batch in batches:
            names = batch["doc_id"].to_pylist()
            for lo, _, buf, offsets in slices(batch["text"]):
                if out is None:
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(path)
                ids, rows = ids_of.encode(buf, offsets)
                ids = ids.astype(kind)
                for i, (a, b) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist()), lo):
                    name = names[i]
                    payload = struct.pack(_ID, name or 0, name is None, kind().itemsize) + ids[a:b].tobytes() + kind(end_id).tobytes()
                    out.write(frame(payload))
                    index.append((at, len(payload)))
                    at += len(payload) + 16
                    n_tokens += b - a + 1
        if out is None:
            return
        out.close()
        with store.open_output_stream(f"{path}.index") as f:
            f.write(np.array(index, "<i8").tobytes())
        yield pa.RecordBatch.from_pydict({"shard": pa.array([task.partitionId()], pa.int32()), "path": [path.removeprefix(base + "/")],
                                          "n_docs": [len(index)], "n_tokens": [n_tokens]})

    ordered = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, "shard int, path string, n_docs long, n_tokens long").write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str, seed: int | None = None) -> DataFrame:
    """The documents of `write_token_files`: doc_id, start (ids of all documents before), ids.

    With a seed, the records of each file are read in random order by the index.
    Every checksum is verified.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files").withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.to_pylist():
                with store.open_input_stream(f"{base}/{file['path']}.index") as f:
                    index = np.frombuffer(f.read(), "<i8").reshape(-1, 2)
                width = None
                order = np.arange(len(index)) if seed is None else np.random.default_rng(seed + file["shard"]).permutation(len(index))
                with store.open_input_file(f"{base}/{file['path']}") as f:
                    if width is None and len(index):
                        width = struct.unpack_from(_ID, f.read_at(12 + _ID_BYTES, int(index[0, 0])), 12)[2]
                    sizes = (index[:, 1] - _ID_BYTES) // (width or 1)
                    starts = file["start"] + np.cumsum(sizes) - sizes
                    for part in np.array_split(order, max(1, int(index[:, 1].sum()) >> 22)):
                        rows = []
                        for i in part.tolist():
                            payload = unframe(f.read_at(int(index[i, 1]) + 16, int(index[i, 0])))
                            name, null, wide = struct.unpack_from(_ID, payload)
                            rows.append((None if null else name, int(starts[i]), np.frombuffer(payload, f"<u{wide}", offset=_ID_BYTES).astype("<i4")))
                        if rows:
                            lengths = np.cumsum([0, *(len(r[2]) for r in rows)])
                            ids = pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.concatenate([r[2] for r in rows])))
                            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), ids], names=["doc_id", "start", "ids"])

    return files.repartition(max(1, files.count())).mapInArrow(run, "doc_id long, start long, ids array<int>")


def id_checksums(sequences: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            values, offsets = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
            pairs = list(zip(offsets[:-1].tolist(), offsets[1:].tolist()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], pa.array([b - a for a, b in pairs], pa.int64()),
                                              pa.array([zlib.crc32(values[a:b]) for a, b in pairs], pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return sequences.select("doc_id", "start", "ids").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
