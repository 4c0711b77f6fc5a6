"""Packing token pieces into training sequences of a fixed length.

Pieces are dealt into blocks of bounded size, and each block is packed by local
search: starting from a best-fit placement, pieces are moved out of the emptiest
sequence, or exchanged one for one or two for one against pieces of fuller ones.
Where the emptiest sequences cannot help each other, all sequences with room
exchange up to two pieces for up to two.  Each step raises the sum of squared
fills, until sequences empty and disappear.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import settled
from tidemark.llm.tokens import shared_encoder, tokenizer_json
from tidemark.llm.wordhash import small_batches

# Pieces packed together by one task; a block wastes less than about one sequence.
BLOCK_PIECES = 40_000

# The emptiest sequences, among which pieces are exchanged first.
SEARCHED = 64

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, capacity: int, end_id: int, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """Each document's ids with ``end_id`` appended, cut every ``capacity`` ids.

    ``docs`` has ``doc_id`` and ``text``; a null or empty text is the end id
    alone.  ``ids_crc32`` is over little-endian unsigned 32-bit ids.  ``with_ids``
    adds the ids themselves.
    """
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    end = np.array([end_id], "<u4").tobytes()

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *([pa.list_(pa.int32())] if with_ids else [])]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(model.value)
        for batch in small_batches(batches) if with_ids else batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(t.as_py() for t in batch["text"])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    row = (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, "<i4")) if with_ids else row)
            columns = list(zip(*rows)) or [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA + ", ids array<int>" * with_ids)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Longest pieces first, each into the fullest sequence with room for it."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a sequence has room r
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = rooms >> lengths[i]
        if fits:
            room = lengths[i] + (fits & -fits).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        room -= lengths[i]
        with_room[room].append(b)
        rooms |= 1 << room
    return bins


def _exchange(donor: list[int], others: list[list[int]], room: np.ndarray,
              lengths: np.ndarray) -> tuple[int, list[int], list[int]] | None:
    """The step that fills one of ``others`` most: its index, what it gets from
    the donor and what it gives back.  None if no step fills any."""
    items = np.array([i for b in others for i in b])
    owner = np.repeat(np.arange(len(others)), [len(b) for b in others])
    best, step = 0, None
    gifts = [[i] for i in donor] + [[i, j] for k, i in enumerate(donor) for j in donor[:k]]
    for gift in gifts:
        size = int(lengths[gift].sum())
        fits = np.flatnonzero(room >= size)  # a plain move
        if len(gift) == 1 and len(fits) and size > best:
            best, step = size, (int(fits[np.argmin(room[fits])]), gift, [])
        gain = size - lengths[items]
        gain[(gain <= 0) | (gain > room[owner])] = 0
        k = int(np.argmax(gain))
        if gain[k] > best:
            best, step = int(gain[k]), (int(owner[k]), gift, [int(items[k])])
    if step is None:
        for b, pieces in enumerate(others):  # two pieces of a fuller sequence for one of the donor's
            own = lengths[pieces]
            for k in range(1, len(pieces)):
                gain = lengths[donor][:, None] - (own[k] + own[:k])[None, :]
                gain[(gain <= 0) | (gain > room[b])] = 0
                if gain.max(initial=0) > best:
                    d, j = np.unravel_index(np.argmax(gain), gain.shape)
                    best, step = int(gain[d, j]), (b, [donor[d]], [pieces[k], pieces[j]])
    return step


def _choices(pieces: list[int], lengths: list[int]) -> dict[int, tuple[int, ...]]:
    """One or two of the pieces for every length that they can make up."""
    alike: dict[int, list[int]] = {}
    for i in pieces:
        alike.setdefault(lengths[i], []).append(i)
    found = {a: (same[0],) for a, same in alike.items()}
    for a, same in alike.items():
        for b, others in alike.items():
            if a < b:
                found.setdefault(a + b, (same[0], others[0]))
        if len(same) > 1:
            found.setdefault(2 * a, (same[0], same[1]))
    return found


def _exchange_all(under: list[list[int]], lengths: list[int], capacity: int) -> bool:
    """Exchange pieces between any of the sequences, fullest first in ``under``; whether any step was found.

    Every sequence gives to the fuller ones before it.  Those with the same
    piece lengths are looked up as one; each takes part in one step at most.
    """
    back = np.full(capacity + 1, capacity + 1)  # for a gift of each length: the least that a fuller sequence returns for it
    taker = np.zeros(capacity + 1, np.int64)
    waiting: list[list[list[int]]] = []  # sequences without a step yet, by kind
    kinds: dict[tuple[int, ...], int] = {}
    changed = False
    for donor in under:
        own = _choices(donor, lengths)
        sizes = np.fromiter(own, np.int64, len(own))
        gain = sizes - back[sizes]
        steps = [int(sizes[k]) for k in np.argsort(-gain) if gain[k] > 0]
        size = next((size for size in steps if waiting[taker[size]]), None)
        if size is not None:
            to, gift = waiting[taker[size]].pop(), own[size]
            returned = _choices(to, lengths)[int(back[size])] if back[size] else ()
            to[:] = [i for i in to if i not in returned] + list(gift)
            donor[:] = [i for i in donor if i not in gift] + list(returned)
            changed = True
            continue
        kind = tuple(sorted(lengths[i] for i in donor))
        if kind not in kinds:
            kinds[kind] = len(waiting)
            waiting.append([])
            room = capacity - sum(kind)
            for size in (0, *own):
                reach = slice(size + 1, size + room + 1)
                better = back[reach] > size
                back[reach][better] = size
                taker[reach][better] = kinds[kind]
        waiting[kinds[kind]].append(donor)
    return changed


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Sequences as lists of piece indexes; every piece is in exactly one.

    Pieces must not be longer than ``capacity``.  The search ends when the
    fewest sequences that could hold all pieces are reached, or when no step
    fills any sequence by means of an emptier one.
    """
    bins = best_fit(lengths, capacity)
    sizes = np.array(lengths, np.int64)
    fill = lambda pieces: int(sizes[pieces].sum())
    # Pieces of over half a sequence never share one.
    least = max(math.ceil(sizes.sum() / capacity), int((2 * sizes > capacity).sum()))
    together = int(np.searchsorted(np.cumsum(np.sort(sizes)), capacity, "right"))  # as many pieces fit at most
    least = max(least, math.ceil(len(sizes) / max(1, together)))
    full = [b for b in bins if fill(b) == capacity]
    under = [b for b in bins if fill(b) < capacity]
    while len(full) + len(under) > least:
        under.sort(key=fill, reverse=True)
        near = under[-SEARCHED:]
        room = np.array([capacity - fill(b) for b in near])
        for k in range(len(near) - 1, 0, -1):
            if step := _exchange(near[k], near[:k], room[:k], sizes):
                break
        else:
            break
        to, gift, back = step
        near[to][:] = [i for i in near[to] if i not in back] + gift
        near[k][:] = [i for i in near[k] if i not in gift] + back
        under = [b for b in under if b]
    while len(full) + len(under) > least:
        fills = [sum(lengths[i] for i in b) for b in under]
        full += [b for b, n in zip(under, fills) if n == capacity]
        under = [under[k] for k in sorted(range(len(under)), key=lambda k: -fills[k]) if fills[k] < capacity]
        if not _exchange_all(under, lengths, capacity):
            break
        under = [b for b in under if b]
    return full + under


def packed_sequences(pieces: DataFrame, capacity: int, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """``pieces`` (as from ``token_pieces``) with their ``sequence_id`` and gapless ``offset`` in it.

    Repeated pieces are all placed.  An empty table gives no sequences.
    """
    pieces = settled(pieces)
    blocks = max(1, math.ceil(pieces.count() / block_pieces))

    def place(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = rows["length"].to_pylist()
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for k, members in enumerate(pack(lengths, capacity)):
            at = 0
            for i in members:
                sequence[i], offset[i] = k, at
                at += lengths[i]
        sequence += rows["block"].to_numpy() << 32
        return (rows.drop_columns("block").append_column("sequence_id", pa.array(sequence))
                .append_column("offset", pa.array(offset)))

    block = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks)).alias("block")
    return (pieces.select("*", block).groupBy("block")
            .applyInArrow(place, f"{PIECE_SCHEMA}, sequence_id long, offset long"))
