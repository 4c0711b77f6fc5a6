"""Chat transcripts from event logs, rendered for training.

A log has one row per event: ``conv_id``, ``turn`` (the message's place), ``seq``
(the event's order), ``event``, ``role`` and ``text``.  Events:

* ``start``, ``edit``, ``regenerate``: the message's text is now ``text``;
* ``delta``: ``text`` is added to it.

A rendered message is ``<|im_start|>ROLE\\nTEXT<|im_end|>\\n``.  Inside role and text
every ``<|`` gets a backslash, and one more if it has some, so control strings
can be neither forged nor lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, BREAK = "<|im_start|>", "<|im_end|>\n", "<|br|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold a log into ``conv_id``, ``turn``, ``role`` and final ``text``.

    Events count in the order of ``seq``; an event delivered twice counts once,
    and of different events with one ``seq`` a delta comes first.  A message
    that begins with deltas is their text.  Null texts and roles are empty; a
    message's role is that of its first event that has one.
    """
    event = F.struct("seq", (F.col("event") != "delta").alias("resets"), F.coalesce("text", F.lit("")).alias("text"),
                     F.coalesce("role", F.lit("")).alias("role"))
    log = F.array_sort(F.collect_set(event))
    last = F.expr("array_max(transform(log, (e, i) -> if(e.resets, i, 0)))")
    role = F.expr("coalesce(get(filter(log, e -> e.role <> ''), 0).role, '')")
    return (events.groupBy("conv_id", "turn").agg(log.alias("log")).withColumn("last", last)
            .select("conv_id", "turn", role.alias("role"),
                    F.array_join(F.expr("transform(slice(log, last + 1, size(log)), e -> e.text)"), "").alias("text")))


def rendered(messages: DataFrame, learnt_role: str = "assistant") -> DataFrame:
    """Each message as ``formatted`` text, with the span in it that a model learns from.

    ``loss_start`` and ``loss_chars`` are in characters; the span is the text of
    ``learnt_role``'s messages and empty in others.  A conversation is its
    messages' ``formatted`` in the order of ``turn``.
    """
    head = F.concat(F.lit(OPEN), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    body = escape(F.col("text"))
    return (messages.select("conv_id", "turn", head.alias("head"), body.alias("body"), (F.col("role") == learnt_role).alias("learnt"))
            .select("conv_id", "turn", F.concat("head", "body", F.lit(CLOSE)).alias("formatted"), F.length("head").alias("loss_start"),
                    F.when(F.col("learnt"), F.length("body")).otherwise(0).alias("loss_chars")))


def parsed(formatted: DataFrame) -> DataFrame:
    """Rendered messages read back: ``role``, ``text`` and the ``learnt`` text, unescaped."""
    inner = F.expr(f"substring(formatted, {len(OPEN) + 1}, length(formatted) - {len(OPEN) + len(CLOSE)})")
    return (formatted.withColumn("inner", inner).withColumn("cut", F.instr("inner", "\n"))
            .select("conv_id", "turn", F.length("formatted").alias("chars"),
                    unescape(F.replace(F.expr("substring(inner, 1, cut - 1)"), F.lit(BREAK), F.lit("\n"))).alias("role"),
                    unescape(F.expr("substring(inner, cut + 1)")).alias("text"),
                    unescape(F.expr("substring(formatted, loss_start + 1, loss_chars)")).alias("learnt")))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """One row per conversation: sizes and checksums of what ``parsed`` returns."""
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text", "learnt")))
    return (messages.groupBy("conv_id")
            .agg(F.count("*").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                 F.sum(F.length("learnt")).alias("loss_chars"), turns.alias("turns"))
            .select("conv_id", "n_turns",
                    F.sha2(F.array_join(F.expr("transform(turns, t -> concat(t.role, '\\n', t.text, '\\n'))"), ""), 256).alias("turns_sha256"),
                    "loss_chars", F.sha2(F.array_join(F.expr("transform(turns, t -> t.learnt)"), ""), 256).alias("loss_sha256"),
                    "formatted_chars"))
