"""Benchmark items inside training documents.

Items are short and documents long, so similarity of the two sets says little;
what counts is how much of the item a document contains.  Items are partitioned
by size, and each partition keeps so many of an item's smallest shingle hashes
(its MinHash sketch) that a document containing the wanted share of the item
must hold at least one of them.  Documents that hold one are verified against
the item's whole shingle set.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.wordhash import mix, shingle_runs, word_hashes

# Items searched for in one pass over the documents, by their text's characters.
PASS_CHARS = 20_000_000

RESULT = "doc_id long, item_id long, n_shared long, n_item long, containment double"


class ItemIndex:
    """Shingle sets and size-partitioned sketches of a bounded set of items."""

    def __init__(self, ids: list[int], texts: pa.Array, width: int, percent: int):
        self.percent = percent
        _, first = word_hashes(texts)
        by_width: dict[int, list[int]] = defaultdict(list)
        for i, n in enumerate(np.diff(first).tolist()):
            if n:
                by_width[min(n, width)].append(i)
        # Items of fewer words than a shingle are looked for as they are.
        self.parts = [(w, self._part([ids[i] for i in some], texts.take(pa.array(some)), w)) for w, some in sorted(by_width.items())]

    def _part(self, ids: list[int], texts: pa.Array, width: int) -> tuple:
        sets = [np.unique(s) for s in shingle_runs(texts, width)]
        keys, owners = [], []
        for i, s in enumerate(sets):
            size_class = 1 << (len(s) - 1).bit_length()  # items of up to so many shingles are sketched alike
            sketch = size_class * (100 - self.percent) // 100 + 1
            smallest = s[np.argsort(mix(s))[:sketch]]
            keys.append(smallest)
            owners.append(np.full(len(smallest), i))
        keys, owners = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(keys, kind="stable")
        seen = np.zeros(1 << 20, bool)
        seen[keys & np.uint64((1 << 20) - 1)] = True
        return ids, sets, keys[order], owners[order], seen

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """(text's index, item id, shared shingles, item's shingles) of every match."""
        for width, (ids, sets, keys, owners, seen) in self.parts:
            for at, own in enumerate(shingle_runs(texts, width)):
                likely = own[seen[own & np.uint64((1 << 20) - 1)]]
                if not len(likely):
                    continue
                likely = np.unique(likely)
                low, high = np.searchsorted(keys, likely), np.searchsorted(keys, likely, "right")
                candidates = {int(owners[k]) for a, b in zip(low.tolist(), high.tolist()) for k in range(a, b)}
                for i in sorted(candidates):
                    shared = int(np.isin(sets[i], own).sum())
                    if 100 * shared >= self.percent * len(sets[i]):
                        yield at, ids[i], shared, len(sets[i])


def contained_items(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Pairs of a document and an item of which it holds ``percent`` of the ``width``-word shingles.

    Returns ``doc_id``, ``item_id``, ``n_shared``, ``n_item`` and
    ``containment``.  Words are compared with A-Z lower-cased.  Null or empty
    texts match nothing; an item of fewer than ``width`` words matches where
    its words stand in a row.  Repeated documents each give their rows; an
    item repeated under one id counts once.

    The items are sent to the tasks in passes of bounded size, so any number
    of them can be searched for.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = chars // PASS_CHARS + 1
    longest_first = items.withColumn("turn", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)))
    found = []
    for turn in range(passes):
        some = longest_first.where(F.col("turn") == turn).select("item_id", "text").toArrow()
        texts = pa.chunked_array(some["text"], pa.string()).combine_chunks() if len(some) else pa.array([], pa.string())
        index = spark.sparkContext.broadcast(ItemIndex(some["item_id"].to_pylist(), texts, width, percent))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(index.value.search(batch["text"]))
                at, item, shared, size = (list(c) for c in zip(*rows)) if rows else ([],) * 4
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(at, pa.int64())), pa.array(item, pa.int64()), pa.array(shared, pa.int64()),
                     pa.array(size, pa.int64()), pa.array([a / b for a, b in zip(shared, size)], pa.float64())],
                    names=["doc_id", "item_id", "n_shared", "n_item", "containment"])

        found.append(docs.select("doc_id", "text").mapInArrow(search, RESULT))
    return reduce(DataFrame.union, found)
