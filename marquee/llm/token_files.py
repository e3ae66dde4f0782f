"""Token-id files: one zstandard frame per document, a shared dictionary and an offset index.

Layout of a folder::

    dictionary-*.zdict   trained on serialized id arrays of short documents
    shard-*.ids          frames of documents in ascending document order, then the index
    manifest/            one committed row per shard (Parquet)

A shard ends with its index (document ids, frame offsets, token counts), the
SHA-256 of the dictionary that its frames need, and the lengths of both, so a
reader finds one short document with two small range reads.
"""

from __future__ import annotations

import hashlib
import io
import posixpath
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.storage import new_file, new_folder, open_folder, staged
from marquee.llm.tokens import encoder

MAGIC = b"IDSHARD1"
FOOTER = "<QQB32s8s"  # documents, start of the index, bytes per id, dictionary hash, magic
MANIFEST = "shard int, file string, documents long, tokens long"


def _sample_share(df: DataFrame, key: str, most: int):
    """A condition that about ``most`` rows meet, picked by a hash of ``key`` (all rows of small tables)."""
    rows = df.count()
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int(min(1.0, most / max(rows, 1)) * (1 << 30))


def train_dictionary(docs: DataFrame, tokenizer_file: str, id_bytes: int, most_documents: int = 2000,
                     most_chars: int = 4000, size: int = 1 << 16) -> bytes:
    """A zstandard dictionary from a bounded sample: about ``most_documents`` texts of up to ``most_chars``.

    Long documents compress well alone, so only short ones are sampled.  Too
    few samples to train on give a plain-content dictionary, none an empty one.
    """
    short = docs.where(F.length("text").between(1, most_chars)).where(_sample_share(docs, "doc_id", most_documents))

    def encode(batches):
        for b in batches:
            yield pa.record_batch({"ids": pa.array(
                [narrow(encoder(tokenizer_file)(t), id_bytes) for t in b.column(0).to_pylist()], pa.binary())})

    samples = [r.ids for r in short.select("text").mapInArrow(encode, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def narrow(ids: bytes, id_bytes: int) -> bytes:
    return ids if id_bytes == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def _dictionary(data: bytes):
    return zstandard.ZstdCompressionDict(data) if len(data) >= 8 else None


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int = 0, folder: str | None = None,
                      level: int = 3) -> str:
    """Encode every whole text, append ``end_id`` and write the ids in ascending ``doc_id`` order; returns the folder.

    A null text is empty and holds only ``end_id``; rows with equal ids stay
    apart, ordered by text; a null ``doc_id`` comes first.  Other columns are
    ignored.  Rows are range-partitioned by ``doc_id``, so each shard is one
    task's bounded share and shards follow each other in order.
    """
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "token-files")
    from tokenizers import Tokenizer
    id_bytes = 2 if max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    docs = docs.select("doc_id", "text")
    trained = train_dictionary(docs, tokenizer_file, id_bytes)
    name, out = new_file(folder, "dictionary", ".zdict")
    with out:
        out.write(trained)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        shard, encode = TaskContext.get().partitionId(), encoder(tokenizer_file)
        press = zstandard.ZstdCompressor(level=level, dict_data=_dictionary(trained), write_content_size=True)
        end = struct.pack("<I", end_id)
        file = out = None
        ids, sizes, counts = [], [], []
        for b in batches:
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                if out is None:
                    file, out = new_file(folder, f"shard-{shard:06d}", ".ids")
                tokens = encode(text) + end
                frame = press.compress(narrow(tokens, id_bytes))
                out.write(frame)
                ids.append(doc_id)
                sizes.append(len(frame))
                counts.append(len(tokens) // 4)
        if out is not None:
            index = pa.table({"doc_id": pa.array(ids, pa.int64()), "size": pa.array(sizes, pa.uint32()),
                              "tokens": pa.array(counts, pa.uint32())})
            sink = io.BytesIO()
            with pa.ipc.new_stream(sink, index.schema) as w:
                w.write_table(index)
            out.write(sink.getvalue())
            out.write(struct.pack(FOOTER, len(ids), sum(sizes), id_bytes, hashlib.sha256(trained).digest(), MAGIC))
            out.close()
            yield pa.record_batch({"shard": pa.array([shard], pa.int32()), "file": [file],
                                   "documents": pa.array([len(ids)], pa.int64()),
                                   "tokens": pa.array([sum(counts)], pa.int64())})

    shards = docs.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(
        F.col("doc_id").asc_nulls_first(), "text").mapInArrow(write, MANIFEST)
    shards.withColumn("dictionary", F.lit(name)).write.parquet(f"{folder}/manifest")
    return folder


def read_index(handle, size: int) -> tuple[pa.Table, int, bytes]:
    """The index of an open shard of ``size`` bytes, its bytes per id and its dictionary's hash."""
    handle.seek(size - struct.calcsize(FOOTER))
    _, start, id_bytes, digest, magic = struct.unpack(FOOTER, handle.read(struct.calcsize(FOOTER)))
    if magic != MAGIC:
        raise ValueError("not a token-id shard")
    handle.seek(start)
    return pa.ipc.open_stream(handle.read(size - struct.calcsize(FOOTER) - start)).read_all(), id_bytes, digest


def _open_shard(folder: str, file: str, dictionary: str):
    fs, path = open_folder(folder)
    where = posixpath.join(path, file)
    handle = fs.open_input_file(where)
    index, id_bytes, digest = read_index(handle, handle.size())
    with fs.open_input_file(posixpath.join(path, dictionary)) as f:
        trained = f.read()
    if hashlib.sha256(trained).digest() != digest:
        raise ValueError(f"{file} was written with another dictionary")
    return handle, index, id_bytes, zstandard.ZstdDecompressor(dict_data=_dictionary(trained))


def _ids(plain: bytes, id_bytes: int) -> bytes:
    return plain if id_bytes == 4 else np.frombuffer(plain, "<u2").astype("<u4").tobytes()


def read_document(folder: str, file: str, dictionary: str, doc_id: int) -> np.ndarray:
    """The ids of one document, read from its shard by range without the other frames."""
    handle, index, id_bytes, unpress = _open_shard(folder, file, dictionary)
    with handle:
        k = index.column("doc_id").to_pylist().index(doc_id)
        sizes = index.column("size").to_numpy().astype(np.int64)
        handle.seek(int(sizes[:k].sum()))
        return np.frombuffer(_ids(unpress.decompress(handle.read(int(sizes[k]))), id_bytes), "<u4")


def read_token_files(spark: SparkSession, folder: str, batch_bytes: int = 1 << 24) -> DataFrame:
    """Every document of a folder: doc_id, start (ids of all documents before it), n_tokens, ids (binary, ``<u4``).

    Shards are read in parallel, one or a few to a task, in batches of about ``batch_bytes``.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    shards = manifest.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    shards = staged(shards.select("file", "dictionary", "base"), "shards")
    count = max(1, shards.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                handle, index, id_bytes, unpress = _open_shard(folder, row["file"], row["dictionary"])
                with handle:
                    handle.seek(0)
                    sizes, tokens = (index.column(c).to_numpy().astype(np.int64) for c in ("size", "tokens"))
                    starts = row["base"] + np.cumsum(tokens) - tokens
                    first = 0
                    while first < len(sizes):
                        last = first + max(1, int(np.searchsorted(np.cumsum(tokens[first:]) * 4, batch_bytes)))
                        ids = [_ids(unpress.decompress(handle.read(int(n))), id_bytes) for n in sizes[first:last]]
                        yield pa.record_batch({
                            "doc_id": index.column("doc_id")[first:last].combine_chunks(),
                            "start": starts[first:last], "n_tokens": tokens[first:last],
                            "ids": pa.array(ids, pa.binary())})
                        first = last

    return shards.repartition(count, "file").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")
