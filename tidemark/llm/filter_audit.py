"""How text filters interact: what each removes, depending on which ran before.

Every document is measured once.  A finite-state transducer reads its UTF-8
bytes: a table gives each byte's class, and the state -- inside a word or
between words -- together with the class tells where words begin and end, while
the same classes count capitals, symbols and code points.  Word spans go into a
hash table that compares their bytes, which counts the distinct ones exactly.

What the filters do in every order then follows from the number of documents per
set of failed filters, of which there are few, so no order reads documents again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.wordhash import small_batches, text_bytes

# Classes of bytes, as bits.  Only white space is not part of a word; every byte
# but the continuation bytes 0x80 to 0xBF begins a code point.
WORD, CAPITAL, SYMBOL, CONTINUES = 1, 2, 4, 8
CLASSES = np.full(256, WORD, np.uint8)
CLASSES[[9, 10, 11, 12, 13, 32]] = 0
CLASSES[65:91] |= CAPITAL
CLASSES[list(b"#$%&*|")] |= SYMBOL
CLASSES[0x80:0xC0] |= CONTINUES
# What the transducer puts out in a state (0 between words, 1 inside one) on a byte of no word or of one.
NOTHING, OPEN, CLOSE = 0, 1, 2
OUTPUTS = np.array([[NOTHING, OPEN], [CLOSE, NOTHING]], np.uint8)

COUNTS = ("words", "distinct_words", "capitals", "symbols", "characters")


def text_counts(texts: pa.Array) -> np.ndarray:
    """One row per text with its ``COUNTS``.  A null text counts as empty."""
    raw, bounds = text_bytes(texts)
    classes = CLASSES[raw]
    in_word = classes & WORD
    state = np.concatenate((np.zeros(1, np.uint8), in_word[:-1]))[:len(raw)]
    # Between two texts a word closes and another may open, so each text starts anew.
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    open_ended = first[(first > 0) & (state[first] == 1)]
    state[first] = 0
    output = OUTPUTS[state, in_word]
    opens = np.flatnonzero(output == OPEN)
    closes = np.sort(np.concatenate((np.flatnonzero(output == CLOSE), open_ended, [len(raw)] if len(raw) and in_word[-1] else []))).astype(np.int64)
    per_text = lambda places: np.diff(np.searchsorted(places, bounds))
    data, begins, ends = raw.tobytes(), opens.tolist(), closes.tolist()
    places = np.searchsorted(opens, bounds).tolist()
    distinct = [len({data[a:b] for a, b in zip(begins[i:j], ends[i:j])}) for i, j in zip(places, places[1:])]
    of_class = lambda bit: per_text(np.flatnonzero(classes & bit))
    return np.column_stack((per_text(opens), distinct, of_class(CAPITAL), of_class(SYMBOL), np.diff(bounds) - of_class(CONTINUES)))


def counted_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with a column for each of ``COUNTS`` in place of ``text``."""
    kept = [c for c in docs.columns if c != "text"]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts = text_counts(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), *(pa.array(counts[:, k], pa.int64()) for k in range(len(COUNTS)))],
                names=[*kept, *COUNTS])

    return docs.mapInArrow(count, ", ".join([fields, *(f"{c} long" for c in COUNTS)]))


def _with_repeats(verdicts: DataFrame, letter: str) -> DataFrame:
    """Documents per part, failed filters and label, where ``letter`` marks a text
    that a smaller ``doc_id`` has as well.

    Copies are added up before they meet, so a text that fills much of the
    table is a few rows here.
    """
    group = ["text_key", "part", "failed", "good", "toxic"]
    per_id = verdicts.groupBy(*group, "doc_id").agg(F.count("*").alias("n"))
    least = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n")))
    per_text = per_id.groupBy(*group).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed"), least.alias("least"))
    first = F.min("least.doc_id").over(Window.partitionBy("text_key"))
    alone = F.col("unnamed") + F.when(F.col("least.doc_id") == F.col("first"), F.col("least.n")).otherwise(0)
    split = F.inline(F.array(F.struct(F.col("failed"), alone.alias("n")),
                             F.struct(F.concat("failed", F.lit(letter)).alias("failed"), (F.col("n") - alone).alias("n"))))
    return per_text.withColumn("first", first).select("part", "good", "toxic", split).where("n > 0")


def filter_interactions(groups: DataFrame, filters: str) -> DataFrame:
    """What every filter does at every step of every order of ``filters``.

    ``groups`` holds numbers of documents ``n`` per ``part``, ``failed`` (the
    letters of all filters that they fail), ``good`` and ``toxic``.
    """
    total = lambda where: F.sum(F.when(where, F.col("n")).otherwise(0))
    per_set = groups.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), total(F.col("good")).alias("good"), total(F.col("toxic")).alias("toxic"))
    sets = per_set.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets"))
    orders = F.array(*(F.lit("".join(p)) for p in permutations(filters)))
    steps = (sets.select("part", "sets", F.explode(orders).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
             .withColumn("letter", F.expr("substring(filter_order, step, 1)"))
             .withColumn("earlier", F.expr("substring(filter_order, 1, step - 1)")))
    fails = "contains(s.failed, letter)"
    reached = "translate(s.failed, earlier, '') = s.failed"

    def added(where: str, value: str = "s.n"):
        return F.expr(f"aggregate(filter(sets, s -> {where}), 0L, (sum, s) -> sum + {value})")

    # A document that fails k filters is removed by each of them in the same share of all orders.
    return steps.select(
        "part", "filter_order", "step",
        added(f"{reached} and not {fails}").alias("kept"), added(f"{reached} and {fails}").alias("removed"),
        added(f"{fails} and not ({reached})").alias("redundant"), added("s.failed = letter").alias("unique_fails"),
        added(f"{reached} and {fails}", "s.good").alias("good_lost"), added(f"{reached} and {fails}", "s.toxic").alias("toxic_lost"),
        added(fails, f"s.n * {factorial(len(filters))} div length(s.failed)").alias("shapley"))


def audited_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The interactions of five filters over ``docs`` (``doc_id``, ``source``, ``text``), per source.

    A document fails A with under 200 words, B if fewer than half of its words
    are distinct, C if over 2 % of its characters are capitals, D with any of
    ``#$%&*|``, and E if a smaller ``doc_id`` has the same text.  ``labels`` tell
    which documents are good (``quality`` 1) or toxic (1).

    A null text is empty, and a null source is the empty part.  Rows that repeat
    a ``doc_id`` each count; rows without one never fail E nor make others fail.
    Any of several labels of a document may mark it.  No documents, no rows.
    """
    text = F.coalesce("text", F.lit(""))
    counted = counted_texts(docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                                        text.alias("text"), F.sha2(text.cast("binary"), 256).alias("text_key")))
    failures = {"A": "words < 200", "B": "100 * distinct_words < 50 * words", "C": "100 * capitals > 2 * characters", "D": "symbols > 0"}
    failed = F.concat(*(F.when(F.expr(test), letter).otherwise("") for letter, test in failures.items()))
    marks = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max(F.col("quality") == 1).alias("is_good"), F.max(F.col("toxic") == 1).alias("is_toxic"))
    mark = lambda name: F.coalesce(F.col(name), F.lit(False))
    verdicts = (counted.select("doc_id", "part", "text_key", failed.alias("failed"))
                .join(marks, F.col("doc_id") == F.col("labelled_id"), "left")
                .select("doc_id", "part", "text_key", "failed", mark("is_good").alias("good"), mark("is_toxic").alias("toxic")))
    return filter_interactions(_with_repeats(verdicts, "E"), "ABCDE")
