"""Token ids stored as directly addressable codes.

An id is split into 8-bit chunks, lowest first.  Level 0 holds the first chunk
of every id, level 1 the second chunk of the ids that have one, and so on; a
bitmap per level tells which ids continue, and a directory of running bit counts
finds an id's place on the next level.  Any id can be read alone.

A stored table has one row per segment.  A segment is::

    b"DAC1", levels: u4, then per level:
    n: u8, chunks: n bytes, continuation bits: ceil(n / 8) bytes (lowest bit first),
    set bits before each run of 512: ceil(n / 512) x u4

with all numbers little-endian and unsigned.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tokens import shared_encoder, tokenizer_json

MAGIC = b"DAC1"
RANK_BITS = 512
# Ids after which a segment is closed; a document is never split.
SEGMENT_IDS = 1 << 20

SEGMENT_SCHEMA = "part int, segment int, start long, n_ids long, doc_ids array<long>, doc_lengths array<long>, codes binary"


def encode_ids(ids: np.ndarray) -> bytes:
    """A segment holding the unsigned ``ids``."""
    levels, rest = [], ids.astype(np.uint64)
    while not levels or len(rest):
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        padded = np.zeros(-(-len(more) // RANK_BITS) * RANK_BITS, np.uint32)
        padded[:len(more)] = more
        counts = padded.reshape(-1, RANK_BITS).sum(1)
        ranks = (np.cumsum(counts) - counts).astype("<u4")
        levels.append(struct.pack("<Q", len(rest)) + rest.astype(np.uint8).tobytes() + bits.tobytes() + ranks.tobytes())
        rest = rest[more] >> np.uint64(8)
    return MAGIC + struct.pack("<I", len(levels)) + b"".join(levels)


class StoredIds:
    """Random and bulk access to a segment's ids."""

    def __init__(self, codes: bytes):
        if codes[:4] != MAGIC:
            raise ValueError("not a token segment")
        at, self._levels = 8, []
        for _ in range(struct.unpack_from("<I", codes, 4)[0]):
            n = struct.unpack_from("<Q", codes, at)[0]
            chunks = np.frombuffer(codes, np.uint8, n, at + 8)
            bits = np.frombuffer(codes, np.uint8, -(-n // 8), at + 8 + n)
            ranks = np.frombuffer(codes, "<u4", -(-n // RANK_BITS), at + 8 + n + len(bits))
            at += 8 + n + len(bits) + 4 * len(ranks)
            self._levels.append((chunks, bits, ranks))

    def __len__(self) -> int:
        return len(self._levels[0][0])

    def __getitem__(self, i: int) -> int:
        """Id ``i``, read without decoding any other."""
        value = 0
        for level, (chunks, bits, ranks) in enumerate(self._levels):
            value |= int(chunks[i]) << 8 * level
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            run = i // RANK_BITS
            before = bits[run * RANK_BITS // 8:i >> 3]
            i = int(ranks[run]) + int(np.bitwise_count(before).sum()) + int(bits[i >> 3] & (1 << (i & 7)) - 1).bit_count()
        return value

    def all(self) -> np.ndarray:
        """Every id, as little-endian unsigned 32-bit numbers."""
        out = np.zeros(len(self), "<u4")
        places = np.arange(len(self))
        for level, (chunks, bits, _) in enumerate(self._levels):
            out[places] |= chunks.astype(np.uint32) << np.uint32(8 * level)
            places = places[np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)]
        return out


def write_token_store(docs: DataFrame, folder: str, end_id: int, tokenizer: str | None = None,
                      segment_ids: int = SEGMENT_IDS) -> None:
    """Encode every text, append ``end_id`` and write the ids to ``folder`` in ascending ``doc_id`` order.

    A null or empty text is the end id alone.  Null doc_ids come first; rows of
    one doc_id are all kept, next to each other.
    """
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared_encoder(model.value), TaskContext.get().partitionId()
        segment, start = 0, 0
        doc_ids: list[int] = []
        held: list[bytes] = []

        def close() -> pa.RecordBatch:
            nonlocal segment, start, doc_ids, held
            ids = np.frombuffer(b"".join(held), "<u4")
            row = {"part": part, "segment": segment, "start": start, "n_ids": len(ids), "doc_ids": doc_ids,
                   "doc_lengths": [len(x) // 4 for x in held], "codes": encode_ids(ids)}
            segment, start, doc_ids, held = segment + 1, start + len(ids), [], []
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())), ("codes", pa.binary())])
        size = 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(t.as_py() for t in batch["text"])):
                doc_ids.append(doc_id)
                held.append(ids + end)
                size += len(held[-1]) // 4
                if size >= segment_ids:
                    yield close()
                    size = 0
        if held:
            yield close()

    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.length("text"))
    in_order.mapInArrow(encode, SEGMENT_SCHEMA).write.parquet(folder)


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, from the stored ids."""
    segments = spark.read.parquet(folder)
    before, total = [], 0
    for row in sorted(segments.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()):  # one row per written part
        before.append((row["part"], total))
        total += row["n"]
    offsets = F.broadcast(spark.createDataFrame(before, "part int, before long"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = StoredIds(row["codes"]).all()
                ends = np.cumsum(row["doc_lengths"])
                starts = ends - row["doc_lengths"]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]),
                     pa.array(row["doc_lengths"], pa.int64()), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (segments.join(offsets, "part").withColumn("start", F.col("start") + F.col("before"))
            .select("start", "doc_ids", "doc_lengths", "codes")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long"))
