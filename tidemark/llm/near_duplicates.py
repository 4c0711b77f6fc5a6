"""Near-duplicate documents by fast similarity sketching.

A document's set of word shingles is sketched in rounds: a round throws every
shingle into a hashed bin, later rounds only fill bins that are still empty, and
the last rounds fill one given bin each.  So every coordinate fills, two sketches
agree on a coordinate as often as their sets are similar, and the agreement is as
concentrated as with independent samples at a fraction of the hashing.

Documents that share a band of coordinates are candidates.  Candidates are
confirmed on their full shingle sets, in groups that hold each text once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.storage import settled, stored
from tidemark.llm.wordhash import mix, shingle_sets

# A pair of similarity 0.8 shares no band with a probability of about 5 in a million.
BANDS, BAND_ROWS = 40, 6
# Shingles sketched at once, and compared at once by one task.
BLOCK_SHINGLES = 1 << 19
GROUP_SHINGLES = 4_000_000

_EMPTY = np.uint64(2**64 - 1)
_LOW = np.uint64(0xFFFFFFFF)


def sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates per set; an empty set's stay at the largest value."""
    out = np.full((len(sets), size), _EMPTY)
    flat = out.reshape(-1)
    lengths = np.array([len(s) for s in sets], np.int64)
    values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), lengths)
    for turn in range(2 * size):
        if not len(values):
            break
        h = mix(values ^ mix(np.array([turn + 1], np.uint64)))
        bins = ((h >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) if turn < size else turn - size
        np.minimum.at(flat, owner * size + bins, (h & _LOW) | np.uint64(turn << 32))
        open_sets = np.zeros(len(sets), bool)
        waiting = owner[np.flatnonzero(np.diff(owner, prepend=-1))]
        open_sets[waiting] = (out[waiting] == _EMPTY).any(1)
        left = open_sets[owner]
        values, owner = values[left], owner[left]
    return out


def band_keys(sketch: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A hash of each band of coordinates; equal bands of two sets have equal keys."""
    steps = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
    keys = (sketch.reshape(len(sketch), bands, rows) * steps).sum(2, dtype=np.uint64)
    return mix(keys + mix(np.arange(1, bands + 1, dtype=np.uint64))).view(np.int64)


def _blocks(sets: Iterator[np.ndarray]) -> Iterator[list[np.ndarray]]:
    block, size = [], 0
    for s in sets:
        block.append(s)
        size += len(s)
        if size >= BLOCK_SHINGLES:
            yield block
            block, size = [], 0
    if block:
        yield block


def document_sketches(docs: DataFrame, width: int, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, two checksums of the set and its band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in _blocks(shingle_sets(batch["text"], width)):
                keys = band_keys(sketches(block, bands * rows), bands, rows)
                sums = [[int(f(s).sum(dtype=np.uint64).view(np.int64)) for s in block] for f in (lambda s: s, mix)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(block)), pa.array([len(s) for s in block], pa.int64()),
                     *(pa.array(s, pa.int64()) for s in sums),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1, dtype=np.int32) * bands), pa.array(keys.reshape(-1)))],
                    names=["doc_id", "n_shingles", "sum_a", "sum_b", "bands"])
                at += len(block)

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>")


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same sets as all links with
    ``100 * intersection >= percent * union`` do.

    The most central set is compared with all others first.  A set that it does
    not link is compared with all others too, unless the shingles that only this
    set has rule out every size of partner in the group.
    """
    n = len(sets)
    lengths = np.array([len(s) for s in sets])
    order = np.argsort(np.concatenate(sets), kind="stable")
    owner = np.repeat(np.arange(n), lengths)
    values = np.concatenate(sets)[order]
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    starts = np.flatnonzero(new)
    shared_by = np.diff(starts, append=len(values))
    token = np.empty(len(values), np.int64)
    token[order] = np.cumsum(new) - 1
    holders = owner[order]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    degree = shared_by[token]
    alone = np.add.reduceat(degree == 1, bounds[:-1])
    by_size = np.sort(lengths)
    group = np.arange(n)
    links = []

    def compare(i: int) -> None:
        own = token[bounds[i]:bounds[i + 1]]
        own = own[shared_by[own] > 1]
        if not len(own):
            return
        spans = shared_by[own]
        places = np.repeat(starts[own] - np.concatenate([[0], np.cumsum(spans)[:-1]]), spans) + np.arange(spans.sum())
        common = np.bincount(holders[places], minlength=n)
        near = 100 * common >= percent * (lengths[i] + lengths - common)
        for j in np.flatnonzero(near & (group != group[i])).tolist():
            if group[j] != group[i]:
                links.append((i, j))
                group[group == group[j]] = group[i]

    hub = int(np.argmax(np.add.reduceat(degree, bounds[:-1]) / lengths))
    compare(hub)
    for i in np.flatnonzero(group != group[hub]).tolist() if n > 2 else []:
        shared = int(lengths[i] - alone[i])
        most = 100 * shared // percent - int(alone[i])  # the largest partner that could still be similar enough
        least = -(-percent * int(lengths[i]) // 100)
        if np.searchsorted(by_size, most, "right") > np.searchsorted(by_size, least, "left"):
            compare(i)
    return links


def _confirmed(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Spanning links inside each group (``grp``, ``i``, ``j``) of documents."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, [], []

        def close() -> pa.RecordBatch:
            links = spanning_links(sets, percent) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([ids[x[k]] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

        for batch in batches:
            keys = zip(*(batch[c].to_pylist() for c in ("grp", "i", "j")))
            for k, doc_id, s in zip(keys, batch["doc_id"].to_pylist(), shingle_sets(batch["text"], width)):
                if k != key:
                    yield close()
                    key, ids, sets = k, [], []
                ids.append(doc_id)
                sets.append(s)
        yield close()

    return (members.repartition("grp", "i", "j").sortWithinPartitions("grp", "i", "j")
            .select("grp", "i", "j", "doc_id", "text").mapInArrow(confirm, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by ``100 * intersection >= percent * union`` of their shingle sets.

    Returns per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id reachable over links,
    its own included) and ``kept`` (it is that document).

    Equal sets are linked without being compared.  Texts that are null or have
    no words link with nothing.  Rows that repeat a doc_id are one document to
    the links.  A row without doc_id takes the component of equal texts, else
    null, and is not kept.
    """
    sketched = stored(document_sketches(docs, width), "sketches")
    same = ["n_shingles", "sum_a", "sum_b"]
    classes = settled(sketched.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("rep")).where("rep is not null"))
    reps = sketched.join(classes.select(F.col("rep").alias("doc_id"), *same), ["doc_id", *same], "left_semi")

    keys = settled(reps.select("doc_id", "n_shingles", F.explode("bands").alias("key")))
    buckets = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    stars = keys.join(buckets, "key").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    groups = connected_components(stars).withColumnRenamed("node", "doc_id")

    sized = settled(reps.select("doc_id", "n_shingles").distinct().join(groups, "doc_id"))
    blocks = (sized.groupBy("component").agg(F.sum("n_shingles").alias("size"))
              .select("component", F.ceil(F.col("size") / GROUP_SHINGLES).alias("blocks")))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    dealt = (sized.join(blocks, "component").withColumn("own", own)
             .select("doc_id", F.col("component").alias("grp"), "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("doc_id", "grp", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    members = docs.select("doc_id", "text").join(dealt, "doc_id")
    linked = connected_components(_confirmed(members, width, percent)).withColumnRenamed("node", "rep")

    labels = classes.join(linked, "rep", "left").select(*same, F.coalesce("component", "rep").alias("component"))
    return (sketched.select("doc_id", *same).join(labels, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))
