"""License statements in text, found by ordered signature rules.

Hundreds of patterns would be slow on every text, so each has gate words, and
only texts that hold them are searched.  Where detections overlap, a rule of
higher priority goes first, then the longer match, then the earlier rule; a
detection that lies inside one that holds is suppressed.  So "GNU Lesser General
Public License" does not also count as the general one.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.license_rules import STRENGTH, Rule, compiled, rules

# Words are digits, letters and all characters beyond ASCII; A-Z are lower-cased.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_GATES = frozenset().union(*(gate for rule in rules() for gate in rule.gates))


@lru_cache(4096)
def _open_rules(present: frozenset[str]) -> list[tuple[int, Rule]]:
    return [(k, rule) for k, rule in enumerate(rules()) if all(present & gate for gate in rule.gates)]


_GATE_BYTES = {gate.encode(): gate for gate in _GATES}


def _holding(found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The detections (rule, start, end) that lie inside no stronger one, by place."""
    order = rules()
    starts, ends, kept = [], [], []  # intervals that lie inside no other one, so both ends ascend
    for k, start, end in sorted(found, key=lambda d: (-order[d[0]].priority, d[1] - d[2], d[0], d[1])):
        at = bisect_right(starts, start)
        if at and ends[at - 1] >= end:
            continue
        kept.append((k, start, end))
        first, last = bisect_left(starts, start), bisect_right(ends, end)
        starts[first:last], ends[first:last] = [start], [end]
    return sorted(kept, key=lambda d: (d[1], d[2], d[0]))


class Scanner:
    """Finds given phrases and license statements in one text at a time."""

    def __init__(self, phrases: Mapping[str, str]):
        self.phrases = [(label, phrase.encode(), compiled(phrase)) for phrase, label in phrases.items()]

    def scan(self, text: bytes) -> tuple[int, list[tuple], list[tuple]]:
        """The number of words, the phrases' places and the rules' detections, in words."""
        words = text.translate(_FOLD).split()
        present = frozenset(_GATE_BYTES[w] for w in _GATE_BYTES.keys() & words)
        opened = _open_rules(present) if present else []
        line = b" %s " % b" ".join(words)
        places = [(label, *m.span()) for label, phrase, pattern in self.phrases if phrase in line for m in pattern.finditer(line)]
        found = [(k, *m.span()) for k, rule in opened for m in rule.pattern.finditer(line)]
        if not places and not found:
            return len(words), [], []
        spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        word_at = lambda rows: [(row[0], int(a), int(b)) for row, (a, b) in
                                zip(rows, np.searchsorted(spaces, [row[1:] for row in rows]))] if rows else []
        kept = [(rules()[k].label, a, b, STRENGTH[rules()[k].priority]) for k, a, b in _holding(word_at(found))]
        return len(words), word_at(places), kept


_PLACE = [("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
_PLACES = pa.list_(pa.struct(_PLACE))
_DETECTIONS = pa.list_(pa.struct([*_PLACE, ("strength", pa.float64())]))


def license_statements(docs: DataFrame, phrases: Mapping[str, str]) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_words``, ``phrases`` and ``detections``.

    ``phrases`` maps lower-case words to a label; all their places are reported,
    whatever else is found there.  ``detections`` are the signature rules' spans
    with their label and strength (0 to 1).  Spans count words from 0, the end
    excluded.  A null, empty or wordless text has no words and no spans;
    repeated rows each give a row.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases)
        for batch in batches:
            rows = [scanner.scan(text.as_py() or b"") for text in batch["text"]]
            as_dicts = lambda spans, *names: [dict(zip(names, s)) for s in spans]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([n for n, _, _ in rows], pa.int64()),
                pa.array([as_dicts(places, "label", "start", "end") for _, places, _ in rows], _PLACES),
                pa.array([as_dicts(found, "label", "start", "end", "strength") for _, _, found in rows], _DETECTIONS),
            ], names=["doc_id", "n_words", "phrases", "detections"])

    place = "label string, start long, end long"
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
              f"phrases array<struct<{place}>>, detections array<struct<{place}, strength double>>")
