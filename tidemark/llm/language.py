"""Language identification by cross-parsing.

For each language a suffix automaton of labelled text tells the longest match of
any text's next letters.  A text is parsed into such longest matches; text of the
same language takes few long phrases, other text many short ones.  The language
with the fewest phrases, normalised by the text's length and the sample's size,
wins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.wordhash import small_batches, text_bytes

UNKNOWN = "und"
# The labelled sample per language: whole texts of so many rows, taken from those of up to
# so many characters while there are any.
SAMPLE_ROWS, SAMPLE_LENGTH = 30, 4000
# Texts are parsed in segments of this many bytes, many side by side.
SEGMENT = 1024
SEGMENTS_AT_ONCE = 4096

_LETTER = regex.compile(r"\p{L}")
_FOLD = np.full(256, 32, np.uint8)  # all but letters and bytes of longer characters counts as a space
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def _folded(raw: np.ndarray) -> np.ndarray:
    """Lower-cased letters with single spaces between words."""
    out = _FOLD[raw]
    gap = out == 32
    gap[1:] &= out[:-1] == 32
    gap[:1] = False
    return out[~gap]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """The transitions of each state; state 0 is the start, and every path is a substring."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = state
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                clone = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[state] = clone
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = clone
                    p = link[p]
        last = state
    return moves


class CrossParser:
    """Parses many texts at once against one automaton per language."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        automata = [suffix_automaton(samples[name]) for name in self.languages]
        seen = sorted({c for a in automata for c in a[0]})
        self._symbol = np.zeros(256, np.int32)  # 0: a byte that no sample has
        self._symbol[seen] = np.arange(1, len(seen) + 1)
        self._width = len(seen) + 1
        roots = np.concatenate([[0], np.cumsum([len(a) for a in automata])])
        self._roots = roots[:-1].astype(np.int32)[:, None]
        table = np.full((roots[-1], self._width), -1, np.int32)
        for root, automaton in zip(roots.tolist(), automata):
            for state, moves in enumerate(automaton):
                for c, to in moves.items():
                    table[root + state, self._symbol[c]] = root + to
        self._table = table.reshape(-1)
        self._bits = np.log2([max(2, len(samples[name])) for name in self.languages])

    def phrases(self, segments: list[np.ndarray]) -> np.ndarray:
        """Phrases of every segment (rows) in every language (columns)."""
        lengths = np.array([len(s) for s in segments])
        order = np.argsort(-lengths, kind="stable")
        grid = np.zeros((lengths.max(initial=0), len(segments)), np.int32)
        for column, i in enumerate(order.tolist()):
            grid[:lengths[i], column] = self._symbol[segments[i]]
        active = np.searchsorted(-lengths[order], -np.arange(1, len(grid) + 1), "right")
        state = np.broadcast_to(self._roots, (len(self.languages), len(segments))).copy()
        count = np.ones(state.shape, np.int32)
        for symbols, n in zip(grid, active.tolist()):
            symbols = symbols[:n]
            now = self._table[state[:, :n] * self._width + symbols]
            ended = now < 0
            count[:, :n] += ended
            again = self._table[self._roots * self._width + symbols]
            now = np.where(ended, np.where(again < 0, self._roots, again), now)
            state[:, :n] = now
        out = np.empty((len(segments), len(self.languages)), np.int64)
        out[order] = count.T
        return out

    def bits_per_byte(self, texts: pa.Array) -> np.ndarray:
        """Cross-parsing entropy of every text (rows) under every language (columns)."""
        raw, bounds = text_bytes(texts)
        total, size = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        held: list[np.ndarray] = []
        owner: list[int] = []

        def parse() -> None:
            np.add.at(total, np.array(owner, np.int64), self.phrases(held))
            held.clear()
            owner.clear()

        for i, (begin, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            text = _folded(raw[begin:end])
            size[i] = len(text)
            for at in range(0, len(text), SEGMENT):
                held.append(text[at:at + SEGMENT])
                owner.append(i)
                if len(held) >= SEGMENTS_AT_ONCE:
                    parse()
        if held:
            parse()
        return total * self._bits / np.maximum(size, 1)[:, None]


def language_samples(labelled: DataFrame, rows: int = SAMPLE_ROWS, length: int = SAMPLE_LENGTH) -> dict[str, bytes]:
    """Sample text per language from ``labelled`` (``doc_id``, ``text``, ``lang``).

    The whole texts of at most ``rows`` rows of a language, chosen by a hash of their
    text.  Those of at most ``length`` characters go first, so that the recogniser, which every
    task holds, stays small.  Rows without text or label are not used.
    """
    some = labelled.where("text is not null and lang is not null").select(
        "lang", "text", F.floor(F.length("text") / length).alias("size"), F.xxhash64("text", "doc_id").alias("h"))
    chosen = Window.partitionBy("lang").orderBy("size", "h")
    picked = some.withColumn("n", F.row_number().over(chosen)).where(F.col("n") <= rows).select("lang", "n", "text").collect()
    parts: dict[str, list[bytes]] = {}
    for row in sorted(picked):
        parts.setdefault(row["lang"], []).append(_folded(np.frombuffer(row["text"].encode(), np.uint8)).tobytes())
    return {lang: b" ".join(texts) for lang, texts in parts.items()}


def identify_language(docs: DataFrame, samples: dict[str, bytes], keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Per row of ``docs`` (with ``text``): the columns ``keep`` as one struct ``row``, and
    ``lang_pred`` and ``score``.

    ``score`` is 0 to 1: how much shorter the text is in the winning language
    than in the next.  A text that is null or has no letter is ``und`` with
    score 0, as is every text if there are no samples.
    """
    shared = docs.sparkSession.sparkContext.broadcast(CrossParser(samples) if samples else None)
    columns = list(dict.fromkeys([*keep, "text"]))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = shared.value
        for batch in small_batches(batches, rows=2500):
            texts = batch["text"]
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if parser and len(texts):
                bits = parser.bits_per_byte(texts)
                best = bits.argmin(1).tolist()
                if bits.shape[1] > 1:
                    two = np.partition(bits, 1, axis=1)
                    scores = 1 - two[:, 0] / np.maximum(two[:, 1], 1e-9)
                else:
                    scores = np.ones(len(texts))
                for i, text in enumerate(texts):
                    if _LETTER.search(text.as_py() or ""):
                        names[i] = parser.languages[best[i]]
                    else:
                        scores[i] = 0
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(names), pa.array(scores)],
                                             names=[*(f"in_{k}" for k in range(len(keep))), "lang_pred", "score"])

    types = "".join(f"in_{k} {docs.schema[c].dataType.simpleString()}, " for k, c in enumerate(keep))
    found = docs.select(*columns).mapInArrow(predict, f"{types}lang_pred string, score double")
    return found.select(F.struct(*[F.col(f"in_{k}").alias(c) for k, c in enumerate(keep)]).alias("row"), "lang_pred", "score")
