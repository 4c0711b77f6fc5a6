"""Scoring texts by prediction by partial matching.

The model is a trie of byte contexts with the symbols seen after each.  A symbol
is predicted by the longest known context; where that has not seen it, the model
pays for an escape, shortens the context and leaves out the symbols that the
longer one has already ruled out.  A text's score is the sum over its bytes and
its end.

All counts take part, however large the corpus: the trie is cut into parts by the
last bytes of the contexts, and each part gives the probabilities of its own
symbols.  Tasks that score texts hold those of the most frequent symbols in
context; the others are joined.

Texts are read as words with A-Z lower-cased, one space between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import settled, stored
from tidemark.llm.wordhash import small_batches, text_bytes, word_hashes

# Bytes of context; one more byte is the symbol.
ORDER = 5
# Contexts that agree in so many last bytes are in one part of the trie; all parts hold the shorter ones.
SHARED = 3
# Distinct symbols in context for a part, about.
PART_KEYS = 1 << 20
# Symbols in context whose probabilities all tasks hold, at most; rarer ones are joined.
HELD_KEYS = 1 << 21
# Words that make up one in so many of all are held by all tasks too.
WORD_RESOLUTION = 1 << 19

# What each symbol of a context gives to the escape.
DISCOUNT = 0.5

END = 0xFF  # a byte that UTF-8 never uses: a text's end
# What a tally counts: symbols in context and words of training rows, and symbols in context of held-out rows.
SYMBOL, WORD, ASKED = 0, 1, 2
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32
_BLOCK_BYTES = 1 << 20


def _streams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of texts as (keys, owner): for every symbol of the texts and
    their ends, the symbol and its context packed into a number, and the index
    of its text in the batch."""
    raw, bounds = text_bytes(texts)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + _BLOCK_BYTES)) - 1)
        end = min(end, len(texts))
        data = _FOLD[raw[bounds[begin]:bounds[end]]]
        owner = np.repeat(np.arange(end - begin), np.diff(bounds[begin:end + 1]))
        space = data == 32
        drop = space.copy()  # a space stays only between two words of one text
        drop[1:] &= space[:-1] | (owner[1:] != owner[:-1])
        keep = ~drop
        data, owner = data[keep], owner[keep]
        tail = np.ones(len(data), bool)
        tail[:-1] = owner[1:] != owner[:-1]
        keep = ~((data == 32) & tail)
        data, owner = data[keep], owner[keep]
        # ORDER end marks before every text, and after the last: contexts never reach into another text.
        stream = np.full(len(data) + (end - begin + 1) * ORDER, END, np.uint8)
        places = np.arange(len(data)) + (owner + 1) * ORDER
        stream[places] = data
        ends = np.cumsum(np.bincount(owner, minlength=end - begin)) + np.arange(1, end - begin + 1) * ORDER
        at = np.concatenate([places, ends])
        keys = np.zeros(len(at), np.uint64)
        for back in range(ORDER, -1, -1):
            keys = keys << np.uint64(8) | stream[at - back]
        yield keys, np.concatenate([owner, np.arange(end - begin)]) + begin
        begin = end


def _counted(values: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if weights is None:
        values = np.sort(values)
    else:
        order = np.argsort(values, kind="stable")
        values, weights = values[order], weights[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    counts = np.diff(starts, append=len(values)) if weights is None else np.add.reduceat(weights, starts) if len(starts) else weights
    return values[starts], counts


def _tally(docs: DataFrame, kinds) -> DataFrame:
    """``kind``, ``key`` and ``n``: how often each key of ``kinds(batch)`` occurs, added up per task first."""
    flush_at = 2_000_000

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(kind: int) -> tuple[np.ndarray, np.ndarray]:
            keys, counts = (np.concatenate(x) for x in zip(*held[kind]))
            return _counted(keys, counts)

        def rows(kind: int) -> Iterator[pa.RecordBatch]:
            keys, counts = merged(kind)
            for at in range(0, len(keys), 500_000):
                some = keys[at:at + 500_000]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), kind, np.int32)), pa.array(some.view(np.int64)),
                                                  pa.array(counts[at:at + 500_000].astype(np.int64))], names=["kind", "key", "n"])

        for batch in small_batches(batches):
            for kind, keys in kinds(batch):
                held.setdefault(kind, []).append(_counted(keys))
                if sum(len(k) for k, _ in held[kind]) > flush_at:
                    held[kind] = [merged(kind)]
                    if len(held[kind][0][0]) > flush_at // 2:
                        yield from rows(kind)
                        del held[kind]
        for kind in list(held):
            yield from rows(kind)

    return (docs.mapInArrow(count, "kind int, key long, n long")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))


class Lookup:
    """Positions of 64-bit keys, by hashing into tables; keys that collide go to the next table."""

    def __init__(self, keys: np.ndarray):
        self._tables = []
        places = np.arange(len(keys), dtype=np.int32)
        bits = max(4, int(2 * len(keys)).bit_length())
        for turn in range(64):
            if not len(places):
                break
            factor = np.uint64((0x9E3779B97F4A7C15 * (2 * turn + 1) | 1) & (2**64 - 1))
            slots = keys[places] * factor >> np.uint64(64 - bits)
            slot_place = np.full(1 << bits, -1, np.int32)
            slot_place[slots] = places
            slot_key = np.zeros(1 << bits, np.uint64)
            slot_key[slots] = keys[slot_place[slots]]
            self._tables.append((factor, np.uint64(64 - bits), slot_key, slot_place))
            places = places[slot_place[slots] != places]
            bits = max(4, int(2 * len(places)).bit_length())

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        found = np.full(len(keys), -1, np.int32)
        open_ = None
        for factor, shift, slot_key, slot_place in self._tables:
            some = keys if open_ is None else keys[open_]
            slots = some * factor >> shift
            place = np.where(slot_key[slots] == some, slot_place[slots], -1)
            taken = slot_place[slots] >= 0  # a key that is in a later table has met its slot taken here
            if open_ is None:
                found = place
                open_ = np.flatnonzero((place < 0) & taken)
            else:
                found[open_] = place
                open_ = open_[(place < 0) & taken]
            if not len(open_):
                break
        return found


class ContextTrie:
    """Log10 probabilities of symbols in their contexts, from counts per order."""

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]], shorter: ContextTrie | None = None):
        """``counts[k]``: packed keys (k context bytes and a symbol), ascending, and their counts.

        With ``shorter``, a trie of shorter contexts, the counts are of the orders after its own.
        """
        self._orders = list(shorter._orders) if shorter else []
        for k, (keys, n) in enumerate(counts, len(self._orders)):
            context = keys >> np.uint64(8)
            starts = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])) if len(keys) else np.zeros(0, np.int64)
            distinct = np.diff(starts, append=len(keys))
            sums = (lambda x, s=starts: np.add.reduceat(x, s).astype(np.float64) if len(s) else np.zeros(0))
            total = sums(n)
            of = np.repeat(np.arange(len(starts)), distinct)
            order = {"symbols": Lookup(keys), "n": n - DISCOUNT, "contexts": Lookup(context[starts]),
                     "first": np.log10((n - DISCOUNT) / total[of]), "escape": np.log10(DISCOUNT * distinct / total),
                     "total": total, "distinct": distinct, "left": np.zeros(0), "left_escape": np.zeros(0)}
            if k and len(keys):
                below = self._orders[-1]
                same = below["symbols"].find(keys & np.uint64((1 << 8 * k) - 1))  # the same symbol one context shorter
                parent = below["contexts"].find(context[starts] & np.uint64((1 << 8 * (k - 1)) - 1))
                order["left"] = below["total"][parent] - sums(below["n"][same] + DISCOUNT)
                order["left_escape"] = DISCOUNT * (below["distinct"][parent] - distinct)
            self._orders.append(order)
        self._unseen = shorter._unseen if shorter else -np.log10(max(1, 256 - len(counts[0][0])))

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """The log10 probability of every packed symbol in its context."""
        out = np.zeros(len(keys))
        rest, longer, last = np.arange(len(keys)), None, None
        for k in range(len(self._orders) - 1, -1, -1):
            order = self._orders[k]
            some = keys[rest] & np.uint64((1 << 8 * (k + 1)) - 1)
            at = order["symbols"].find(some)
            hit = at >= 0
            if longer is None:
                out[rest[hit]] += order["first"][at[hit]]
            else:
                known = longer >= 0
                a, b = hit & known, hit & ~known
                out[rest[b]] += order["first"][at[b]]
                out[rest[a]] += np.log10(order["n"][at[a]] / last["left"][longer[a]])
            context = order["contexts"].find(some[~hit] >> np.uint64(8))
            rest = rest[~hit]
            pay = np.where(context >= 0, order["escape"][context] if len(order["escape"]) else 0, 0)
            if longer is not None:
                child = longer[~hit]
                inner = child >= 0
                escape, left = last["left_escape"][child[inner]], last["left"][child[inner]]
                # If every symbol is ruled out already, passing this context costs nothing.
                pay[inner] = np.log10(np.where(left > 0, escape, 1) / np.where(left > 0, left, 1))
            out[rest] += pay
            longer, last = context, order
            if not len(rest):
                break
        out[rest] += self._unseen
        return out


def _by_order(keys: np.ndarray, n: np.ndarray, orders: range) -> list[tuple[np.ndarray, np.ndarray]]:
    return [_counted(keys & np.uint64((1 << 8 * (k + 1)) - 1), n) for k in orders]


def _symbol_scores(tally: DataFrame) -> DataFrame:
    """``key``, ``n`` and ``score``: every symbol in context of any row, how often
    it occurs and its log10 probability by the counts of all training rows."""
    grams = tally.where(F.col("kind") != WORD)
    short = (grams.where(F.col("kind") == SYMBOL).groupBy(F.col("key").bitwiseAND((1 << 8 * SHARED) - 1).alias("key"))
             .agg(F.sum("n").alias("n")).toArrow())
    shorter = tally.sparkSession.sparkContext.broadcast(
        ContextTrie(_by_order(short["key"].to_numpy().view(np.uint64), short["n"].to_numpy(), range(SHARED))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        part = pa.Table.from_batches(rows)
        keys, n, learnt = part["key"].to_numpy().view(np.uint64), part["n"].to_numpy(), part["kind"].to_numpy() == SYMBOL
        trie = ContextTrie(_by_order(keys[learnt], n[learnt], range(SHARED, ORDER + 1)), shorter.value)
        keys, n = _counted(keys, n)
        for at in range(0, len(keys), 200_000):
            some = keys[at:at + 200_000]
            yield pa.RecordBatch.from_arrays([pa.array(some.view(np.int64)), pa.array(n[at:at + 200_000]), pa.array(trie.log10(some))],
                                             names=["key", "n", "score"])

    parts = grams.count() // PART_KEYS + 1
    ending = F.shiftright("key", 8).bitwiseAND((1 << 8 * SHARED) - 1)
    return grams.repartition(parts, ending).mapInArrow(score, "key long, n long, score double")


def _most_frequent(symbols: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """``symbols`` in two: at most ``most`` that occur more often than all others, and these."""
    size = F.floor(16 * F.log2("n")).cast("int")
    least, held = 1 << 30, 0
    for row in sorted(symbols.groupBy(size.alias("size")).count().collect(), reverse=True):
        held += row["count"]
        if held > most:
            break
        least = row["size"]
    return symbols.where(size >= least), symbols.where(size < least)


def score_texts(docs: DataFrame, training) -> DataFrame:
    """Score every text with models learnt from the rows where ``training`` holds.

    ``docs`` has ``doc_id`` and ``text``.  Returns per row ``doc_id``,
    ``held_out`` (not a training row), ``n_tokens`` (words and the end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (log10 probability by smoothed word counts) and ``score`` (by partial
    matching).  A null or empty text is its end alone.  A row for which
    ``training`` is null is held out.  Without training rows, ``base_score``
    treats every token as new and ``score`` every byte as equally likely.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", (~F.coalesce(training, F.lit(False))).alias("held_out"))

    def kinds(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for held_out, kind in ((False, SYMBOL), (True, ASKED)):
            texts = batch["text"].filter(pc.equal(batch["held_out"], held_out))
            for keys, _ in _streams(texts):
                yield kind, keys
            if not held_out:
                yield WORD, word_hashes(texts)[0]

    tally = stored(_tally(rows.select("text", "held_out"), kinds), "tally")
    grams, words = tally.where(F.col("kind") == SYMBOL), tally.where(F.col("kind") == WORD).select(F.col("key").alias("word"), "n")
    n_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = grams.where(F.col("key").bitwiseAND(0xFF) == END).agg(F.sum("n")).first()[0] or 0
    n_tokens, distinct = n_words + ends, distinct + (ends > 0)
    smooth = n_tokens + 0.1 * (distinct + 1)
    common = words.where(F.col("n") >= n_words / WORD_RESOLUTION).toArrow()
    common_words = common["word"].to_numpy().view(np.uint64)
    frequent, others = _most_frequent(stored(_symbol_scores(tally), "symbols"), HELD_KEYS)
    held = frequent.select("key", "score").toArrow()
    model = spark.sparkContext.broadcast((Lookup(held["key"].to_numpy().view(np.uint64)), held["score"].to_numpy(),
                                          Lookup(common_words), np.log10(common["n"].to_numpy() + 0.1)))
    end_score = float(np.log10(ends + 0.1))

    def lists(owner: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
        bounds = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.view(np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, symbol_scores, lookup, word_scores = model.value
        for batch in small_batches(batches):
            texts, n = batch["text"], len(batch)
            total, rare_owner, rare_keys = np.zeros(n), [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for keys, owner in _streams(texts):
                at = symbols.find(keys)
                known = at >= 0
                total += np.bincount(owner[known], symbol_scores[at[known]], minlength=n)
                owner, keys = owner[~known], keys[~known]
                order = np.argsort(owner, kind="stable")
                rare_owner.append(owner[order])
                rare_keys.append(keys[order])
            hashes, first = word_hashes(texts)
            at = lookup.find(hashes)
            owner = np.repeat(np.arange(n), np.diff(first))
            known = at >= 0
            base = np.bincount(owner[known], word_scores[at[known]], minlength=n) if known.any() else np.zeros(n)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(np.diff(first) + 1), pa.array(np.bincount(owner[known], minlength=n)),
                 pa.array(base), pa.array(total), lists(owner[~known], hashes[~known], n),
                 lists(np.concatenate(rare_owner), np.concatenate(rare_keys), n)],
                names=["doc_id", "held_out", "n_tokens", "n_common", "common_score", "held_score", "words", "symbols"])

    scored = stored(rows.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_common long, common_score double, "
                                           "held_score double, words array<long>, symbols array<long>")
                    .withColumn("row", F.monotonically_increasing_id()), "scored")
    rare_words = (scored.select("row", F.explode("words").alias("word")).join(words, "word", "left")
                  .select("row", F.log10(F.coalesce("n", F.lit(0)) + 0.1).alias("word_score"), "n", F.lit(0.0).alias("score")))
    rare_symbols = (scored.select("row", F.explode("symbols").alias("key")).join(others.select("key", "score"), "key")
                    .select("row", F.lit(0.0).alias("word_score"), F.lit(None).cast("long").alias("n"), "score"))
    rare = (rare_words.union(rare_symbols).groupBy("row")
            .agg(F.sum("word_score").alias("rare_score"), F.count("n").alias("n_rare"), F.sum("score").alias("joined_score")))
    known = F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + F.lit(int(ends > 0))
    base = (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) + F.lit(end_score)
            - F.col("n_tokens") * F.lit(float(np.log10(smooth))))
    return scored.drop("words", "symbols").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", known.alias("n_known"), F.lit(n_tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"), (F.col("held_score") + F.coalesce("joined_score", F.lit(0.0))).alias("score"))
