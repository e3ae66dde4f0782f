"""How the tokens of two tokenizers cut the same text.

Texts are encoded by both tokenizers in blocks.  Inside a block everything is
an Arrow column: flat token lists with the document of each token, running
sums of token lengths that start anew in each document, and a hash join on
(document, end) that finds where both tokenizers end a token.  Tokens between
two such places form a group.  Two tokens whose bytes overlap are linked; the
links of each pair of ids are counted per block, and Spark adds the counts up.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marquee.llm.pieces import piece_bytes, piece_encoder
from marquee.llm.storage import staged
from marquee.llm.tokens import encoder, token_bytes

#: Characters of text in a block, about; one longer text is a block of its own.
BLOCK_CHARS = 2_000_000
LINKS = "link_pairs array<int>, link_counts array<int>, block string, pairs array<long>, pair_counts array<long>"


class _Side:
    """One tokenizer: its encoder, the bytes of each id, and each id as text with what may follow it."""

    def __init__(self, encode, bytes_of: list[bytes], between: str):
        self.encode = encode
        self.bytes = pa.array(bytes_of, pa.binary())
        self.lengths = np.array([len(b) for b in bytes_of], np.int64)
        self.marked = [f"{k}{mark}" for mark in (",", between, "") for k in range(len(bytes_of))]


@functools.cache
def _sides(byte_file: str, piece_file: str) -> tuple[_Side, _Side, pa.Array]:
    plain = encoder(byte_file, plain=True)
    first = _Side(lambda text: plain(" " + text), token_bytes(byte_file), "|")
    second = _Side(piece_encoder(piece_file), piece_bytes(piece_file), ";")
    return first, second, pa.array(first.marked + second.marked)


def _tokens(side: _Side, texts: list[str | None]) -> list[np.ndarray]:
    return [np.frombuffer(side.encode(text) if text else b"", "<u4") for text in texts]


def _spelled(side: _Side, ids: np.ndarray) -> bytes:
    """The joined bytes of tokens."""
    found = side.bytes.take(pa.array(ids))
    return found.buffers()[2].slice(0, int(side.lengths[ids].sum())).to_pybytes() if len(found) else b""


def _flat(tokens: list[np.ndarray], side: _Side) -> pa.Table:
    """One row per token: its document, id, position in the block and end in bytes inside its document."""
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(tokens)))
    doc, ids = pc.list_parent_indices(lists), pc.list_flatten(lists)
    ends = np.concatenate([[0], np.cumsum(side.lengths[ids.to_numpy()])])
    ends = ends[1:] - ends[offsets[:-1]][doc.to_numpy()]
    return pa.table({"doc": doc, "end": ends, "id": ids, "at": np.arange(len(ids))})


def _written(first: _Side, second: _Side, strings: pa.Array, a: pa.Table, b: pa.Table, cut_a: np.ndarray,
             cut_b: np.ndarray, docs: int) -> pa.Array:
    """The groups of each document as ``a1,a2|b1;a3|b2,b3``."""
    of_a, of_b = (np.searchsorted(cut, np.arange(t.num_rows)) for cut, t in ((cut_a, a), (cut_b, b)))
    place_a = np.arange(a.num_rows) + np.concatenate([[0], cut_b + 1])[of_a]
    place_b = np.arange(b.num_rows) + cut_a[of_b] + 1 if b.num_rows else of_b
    mark_a, mark_b = np.zeros(a.num_rows, np.int64), np.zeros(b.num_rows, np.int64)
    mark_a[cut_a], mark_b[cut_b] = 1, 1
    doc_a, doc_b = a["doc"].to_numpy(), b["doc"].to_numpy()
    mark_b[np.flatnonzero(np.diff(doc_b, append=-1))] = 2  # nothing follows a document's last group
    order = np.empty(a.num_rows + b.num_rows, np.int64)
    order[place_a] = a["id"].to_numpy() + mark_a * len(first.bytes)
    order[place_b] = b["id"].to_numpy() + mark_b * len(second.bytes) + len(first.marked)
    text = strings.take(pa.array(order))
    ends = np.frombuffer(text.buffers()[1], np.int32) if len(text) else np.zeros(1, np.int32)
    per_doc = np.bincount(doc_a, minlength=docs) + np.bincount(doc_b, minlength=docs)
    offsets = ends[np.concatenate([[0], np.cumsum(per_doc)])].astype(np.int32)
    return pa.StringArray.from_buffers(docs, pa.py_buffer(offsets), text.buffers()[2] or pa.py_buffer(b""))


def _align(first: _Side, second: _Side, strings: pa.Array, doc_ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
    ours, theirs = _tokens(first, texts), _tokens(second, texts)
    joined = b"".join(b" " + text.encode() for text in texts if text)
    if not (_spelled(first, np.concatenate(ours)) == joined == _spelled(second, np.concatenate(theirs))):
        for k, text in enumerate(texts):
            if text and not (_spelled(first, ours[k]) == b" " + text.encode() == _spelled(second, theirs[k])):
                ours[k] = theirs[k] = np.zeros(0, "<u4")
    docs, a, b = len(texts), _flat(ours, first), _flat(theirs, second)

    both = a.select(["doc", "end", "at"]).join(b.select(["doc", "end", "at"]), ["doc", "end"], join_type="inner",
                                               right_suffix="_b", use_threads=False)
    cut_a, cut_b = np.sort(both["at"].to_numpy()), np.sort(both["at_b"].to_numpy())
    groups = np.bincount(both["doc"].to_numpy(), minlength=docs)

    # A link ends where a token ends; each end that is not shared by both sides is counted for one of them.
    end_a, end_b = (np.cumsum(side.lengths[t["id"].to_numpy()]) for side, t in ((first, a), (second, b)))
    inner = np.ones(b.num_rows, bool)
    inner[cut_b] = False
    inner = np.flatnonzero(inner)
    around = np.searchsorted(end_a, end_b[inner])
    at_a, at_b = np.empty((2, a.num_rows + len(inner)), np.int64)
    by_a = np.ones(len(at_a), bool)
    by_a[around + np.arange(len(inner))] = False
    at_a[by_a], at_b[by_a] = np.arange(a.num_rows), np.searchsorted(end_b, end_a)
    at_a[~by_a], at_b[~by_a] = around, inner
    pair = a["id"].to_numpy()[at_a].astype(np.int64) << 32 | b["id"].to_numpy()[at_b]
    links = pa.table({"doc": a["doc"].to_numpy()[at_a], "pair": pair})
    per_doc = links.group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")])
    per_doc = per_doc.take(np.argsort(per_doc["doc"].to_numpy(), kind="stable"))  # nearly in order
    per_pair = per_doc.group_by("pair", use_threads=False).aggregate([("count_all", "sum")])
    coded = pc.index_in(per_doc["pair"].combine_chunks(), per_pair["pair"].combine_chunks())
    ends = pa.array(np.searchsorted(per_doc["doc"].to_numpy(), np.arange(docs + 1)), pa.int32())
    once = pa.array([0] + [per_pair.num_rows] * docs, pa.int32())  # the block's pairs stand in its first row
    size = lambda t: pa.array(np.bincount(t["doc"].to_numpy(), minlength=docs))
    return pa.record_batch({
        "doc_id": doc_ids, "n_a": size(a), "n_b": size(b), "n_groups": pa.array(groups), "n_links": size(links),
        "groups": _written(first, second, strings, a, b, cut_a, cut_b, docs),
        "link_pairs": pa.ListArray.from_arrays(ends, coded),
        "link_counts": pa.ListArray.from_arrays(ends, per_doc["count_all"].combine_chunks().cast(pa.int32())),
        "block": pa.array([uuid.uuid4().hex] * docs),
        "pairs": pa.ListArray.from_arrays(once, per_pair["pair"].combine_chunks()),
        "pair_counts": pa.ListArray.from_arrays(once, per_pair["count_all_sum"].combine_chunks())})


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """The tokens of every whole text under two tokenizers, cut into the smallest groups that span the same bytes.

    ``byte_file`` is a byte-level tokenizer (A) and encodes a space and the
    text; ``piece_file`` (B) adds that space itself.  Returns doc_id, the
    numbers of tokens, groups and links, and ``groups`` as text: ids of A, a bar
    and ids of B, groups parted by semicolons.  The columns after these hold the
    links for :func:`count_links`.  A text that is null or empty, or that a
    tokenizer cannot spell byte for byte, has no tokens, with counts of 0 and ''.
    Rows that repeat a doc_id, and null doc_ids, are rows of their own; other columns are not read.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _sides(byte_file, piece_file)
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(size // BLOCK_CHARS, prepend=0))
            for low, high in zip([0, *cuts], [*cuts, len(size)], strict=True):
                if low < high:
                    yield _align(*sides, batch.column(0).slice(low, high - low),
                                 batch.column(1).slice(low, high - low).to_pylist())

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {doc_id}, n_a long, n_b long, n_groups long, n_links long, groups string, {LINKS}")


def count_links(aligned: DataFrame) -> DataFrame:
    """Replace the link columns of :func:`align_tokens` by what the whole corpus says about each document's links.

    ``count_sum`` adds up, over a document's links, how many links of all
    documents join the same two ids.  ``n_best`` counts its links whose pair is
    the most frequent one of its B id, ties included.  All other columns stay.

    A pair is looked up once for each block that has it, so a pair found in
    every document does not gather their rows in one task.
    """
    aligned = staged(aligned, "aligned")
    pairs = aligned.where("size(pairs) > 0").select("block", F.posexplode(F.arrays_zip("pairs", "pair_counts"))).select(
        "block", F.col("pos").alias("place"), F.col("col.pairs").alias("pair"), F.col("col.pair_counts").alias("n"))
    counts = pairs.groupBy("pair").agg(F.sum("n").alias("links"))
    second = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    most = counts.groupBy(second.alias("second")).agg(F.max("links").alias("most"))
    counts = counts.withColumn("second", second).join(most, "second").select(
        "pair", "links", (F.col("links") == F.col("most")).alias("best"))
    known = pairs.join(counts, "pair").groupBy(F.col("block").alias("of_block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "links", "best"))).alias("known"))

    carried = [c for c in aligned.columns if c not in ("link_pairs", "link_counts", "block", "pairs", "pair_counts")]
    schema = StructType([*aligned.select(*carried).schema, StructField("n_best", LongType()), StructField("count_sum", LongType())])

    def look_up(docs: pa.Table, found: pa.Table) -> pa.Table:
        links = np.zeros(0, np.int64) if not found.num_rows else found["known"].combine_chunks().flatten().field("links").to_numpy()
        best = np.zeros(0, bool) if not found.num_rows else found["known"].combine_chunks().flatten().field("best").to_numpy(zero_copy_only=False)
        lists = docs["link_pairs"].combine_chunks()
        owner, pair = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy()
        times = pc.list_flatten(docs["link_counts"].combine_chunks()).to_numpy()
        total, of_best = np.zeros(docs.num_rows, np.int64), np.zeros(docs.num_rows, np.int64)
        np.add.at(total, owner, times * links[pair])
        np.add.at(of_best, owner, times * best[pair])
        return docs.select(carried).append_column("n_best", pa.array(of_best)).append_column("count_sum", pa.array(total))

    return aligned.drop("pairs", "pair_counts").groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(look_up, schema)
