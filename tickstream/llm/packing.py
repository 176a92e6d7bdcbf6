"""Documents packed into fixed-length token sequences by best-fit decreasing."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.tables import stored

END_ID = 1
# Texts that stand for one token of the byte-level vocabulary, and its id.
MARKS = {"<|endoftext|>": 50256}
PIECES_PER_GROUP = 20_000
CACHED_CHUNKS = 1_000_000
SEGMENT = 1 << 20
# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The Unicode white space characters.
_SPACE = r"\t-\r \x85\xa0  -     　"
# No token reaches from a letter or digit into a sign, or from either into white space, so texts
# can be cut there and each distinct chunk encoded once.
_CHUNK = re.compile(rf"[{_SPACE}]*(?:[^\W_]+|(?:[^\w{_SPACE}]|_)+[^\W_]*)|[{_SPACE}]+")

_MARK = re.compile(f"({'|'.join(map(re.escape, MARKS))})")


class ChunkIds(dict):
    """Token ids of text chunks as little-endian 32-bit bytes, computed when first asked for."""

    def __init__(self, ranks_file: str):
        super().__init__()
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        ids = np.array(self._encode(chunk), "<u4").tobytes()
        if len(chunk) < 40:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text; each mark in it is one token, and the text on either side is encoded by itself."""
        parts = (np.array([MARKS[p]], "<u4").tobytes() if p in MARKS else self._encode_plain(p) for p in _MARK.split(text))
        return b"".join(parts)

    def _encode_plain(self, text: str) -> bytes:
        parts, at, step = [], 0, SEGMENT
        while at < len(text):
            chunks = _CHUNK.findall(text, at, at + step)
            end = at + step
            if end < len(text):  # the last chunk may go on
                if len(chunks) == 1:
                    step *= 2
                    continue
                end -= len(chunks.pop())
            parts.append(b"".join(map(self.__getitem__, chunks)))
            at, step = end, SEGMENT
        return b"".join(parts)


@lru_cache(maxsize=2)
def _chunk_ids(ranks_file: str) -> ChunkIds:
    return ChunkIds(ranks_file)


def _cut(ranks_file: str, length: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _chunk_ids(ranks_file), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            row, start, size, crc, total, pieces = [], [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                for at in range(0, len(ids), 4 * length):
                    piece = ids[at:at + 4 * length]
                    row.append(i)
                    start.append(at // 4)
                    size.append(len(piece) // 4)
                    crc.append(zlib.crc32(piece))
                    total.append(len(ids) // 4)
                    if keep_ids:
                        pieces.append(np.frombuffer(piece, "<i4"))
            columns = [batch.column(0).take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, size, crc, total))]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            if keep_ids:
                columns, names = [*columns, pa.array(pieces, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names=names)
    return run


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Window and offset of each length, in the given order, each in the tightest window that it fits.

    A segment tree over the remaining capacities says which of them have an open window.
    """
    leaves = 1 << capacity.bit_length()
    tree, waiting = [0] * (2 * leaves), [[] for _ in range(capacity + 1)]
    windows, offsets, opened = [], [], 0
    for length in lengths:
        node = leaves + length
        while not tree[node]:
            while node & 1:
                node >>= 1
            if not node:
                break
            node += 1
        if node:
            while node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            room = node - leaves
            window = waiting[room].pop()
            while node:
                tree[node] -= 1
                node >>= 1
        else:
            window, room, opened = opened, capacity, opened + 1
        windows.append(window)
        offsets.append(capacity - room)
        if room > length:
            waiting[room - length].append(window)
            node = leaves + room - length
            while node:
                tree[node] += 1
                node >>= 1
    return windows, offsets


def _pack(length: int):
    def run(table: pa.Table) -> pa.Table:
        sizes = table["length"].to_numpy()
        keys = [table["ids_crc32"].to_numpy(), table["start"].to_numpy(), table["doc_id"].fill_null(-1).to_numpy(), -sizes]
        table = table.take(pa.array(np.lexsort(keys)))
        windows, offsets = best_fit(table["length"].to_pylist(), length)
        first = table["part"][0].as_py() << 32
        return (table.drop_columns(["part"]).append_column("sequence_id", pa.array(np.array(windows, np.int64) + first))
                .append_column("offset", pa.array(offsets, pa.int64())))
    return run


def pack_documents(documents: DataFrame, ranks_file: str | None = None, length: int = 2048, keep_ids: bool = False) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens[, ids], sequence_id, offset``: one row per piece.

    Each text becomes its token ids and the end id 1; ``ranks_file`` is a byte-level vocabulary as
    ranks, by default the 50k one in ``$TOKENIZER_DIR``. Documents over ``length`` ids are first cut
    into full windows. The pieces are then dealt into groups of about 20,000, and each group is
    packed longest first, each piece into the open sequence that it fills best. ``offset`` is the
    piece's place in its sequence. ``keep_ids`` adds the ids themselves.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A null or empty text is
    one piece with just the end id. Rows that repeat a ``doc_id``, or have none, are packed like others.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    columns = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = stored(documents.select(F.col("doc_id").cast("long"), "text")
                    .mapInArrow(_cut(ranks_file, length, keep_ids), columns + ", ids array<int>" * keep_ids)
                    .withColumn("piece", F.monotonically_increasing_id()))
    groups = -(-pieces.count() // PIECES_PER_GROUP) or 1
    part = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups))
    packed = (pieces.drop("ids").withColumn("part", part).groupBy("part")
              .applyInArrow(_pack(length), columns + ", piece long, sequence_id long, offset long"))
    if keep_ids:  # only lengths are packed; the ids join their pieces afterwards
        packed = packed.join(pieces.select("piece", "ids"), "piece")
    return packed.drop("piece")
