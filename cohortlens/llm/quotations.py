"""Conversations rebuilt from the quotations in their messages.

Replies quote what they answer in lines that begin with ``>``, one mark for each level.
Quoted passages are found in the earlier messages of the same conversation, which gives
each message the one it replies to; the quotes themselves are dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.stages import checkpointed, stored

LEAST_PART_WORDS = 3      # shorter lines and paragraphs alone do not tell one message from another


def _normal(text: Column) -> Column:
    """Text with one space between words and in lower case, as clients wrap quoted lines anew."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _hashes(passage: Column) -> Column:
    """Hashes of a passage as a whole and of each paragraph and line that is long enough."""
    parts = F.concat(F.split(passage, r"\n\s*\n"), F.split(passage, "\n"))
    long = F.filter(F.transform(parts, _normal),
                    lambda part: F.size(F.split(part, " ")) >= LEAST_PART_WORDS)
    whole = F.filter(F.array(_normal(passage)), lambda text: text != "")
    return F.transform(F.array_union(whole, long), lambda text: F.xxhash64(text))


def _answer(said: Column, quoted: Column) -> Column:
    """Hash of a text with what it quotes, which tells equal texts apart; none without a quote."""
    both = F.array(_normal(said), _normal(quoted))
    return F.transform(F.filter(F.array(both), lambda pair: ~F.array_contains(pair, "")),
                       lambda pair: F.xxhash64(pair))


def _at_level(level: int) -> Column:
    chosen = F.filter("quotes", lambda quote: quote["level"] == level)
    return F.array_join(F.transform(chosen, lambda quote: quote["passage"]), "\n")


def _replies(parsed: DataFrame) -> DataFrame:
    """(conv_id, turn, reply_to) of the messages whose quotes earlier messages hold.

    For each hash of a quote, one pass over the conversation's texts in order gives the first
    and the latest earlier message that hold it. No message before the latest of the first
    ones holds all of a quote, and none behind the earliest of the latest ones.
    """
    def listed(hashes: Column, level: Column, source: Column) -> Column:
        return F.transform(hashes, lambda one: F.struct(
            one.alias("hash"), level.cast("int").alias("level"), source.alias("source")))

    own, turn = F.col("own_text"), F.col("turn")
    no_level, no_source = F.lit(None), F.lit(None).cast(parsed.schema["turn"].dataType)
    passages = F.concat(
        listed(F.concat(_hashes(own), _answer(own, _at_level(1))), no_level, turn),
        F.flatten(F.transform("quotes", lambda quote: listed(
            _hashes(quote["passage"]), quote["level"], no_source))),
        listed(_answer(_at_level(1), _at_level(2)), F.lit(1), no_source))
    # Quotes come before the texts of the same turn, as no message answers itself.
    so_far = Window.partitionBy("conv_id", "hash").orderBy("turn", F.col("source").isNotNull())
    return (parsed.where("conv_id is not null and turn is not null")
            .select("conv_id", "turn", F.inline(passages))
            .select("conv_id", "turn", "level", F.min("source").over(so_far).alias("first"),
                    F.max("source").over(so_far).alias("latest"))
            .where("level is not null and first is not null")
            .groupBy("conv_id", "turn", "level")
            .agg(F.greatest(F.max("first"), F.min("latest")).alias("source"))
            .groupBy("conv_id", "turn")
            .agg(F.max_by("source", F.struct(F.col("level") == 1, "source")).alias("reply_to")))


def parse_quotes(messages: DataFrame) -> DataFrame:
    """Adds to each message ``own_text`` and ``quotes``, an array of (level, passage).

    A passage is a run of lines at one level. Lines that only introduce a quote stay in the
    message's own text.
    """
    marks = r"^(?:[ \t]*>)+"
    lines = F.transform(F.split(F.translate(F.coalesce("text", F.lit("")), "\0", ""), "\n"),
                        lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, marks, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(line, marks + " ?", "").alias("line")))
    # A NUL and the level stand before every line whose level differs from the one above.
    runs = F.transform("lines", lambda one, at: F.when(
        one["level"] == F.get("lines", at - 1)["level"], F.concat(F.lit("\n"), one["line"]))
        .otherwise(F.concat(F.lit("\0"), one["level"].cast("string"), F.lit(":"), one["line"])))
    passages = F.transform(F.filter(F.split(F.array_join(runs, ""), "\0"), lambda run: run != ""),
                           lambda run: F.struct(
        F.substring_index(run, ":", 1).cast("int").alias("level"),
        F.regexp_replace(run, r"^\d+:", "").alias("passage")))
    own = F.filter("passages", lambda one: one["level"] == 0)
    return (messages.withColumn("lines", lines).withColumn("passages", passages)
            .withColumn("own_text", F.trim(F.array_join(F.transform(own, lambda one: one["passage"]), "\n")))
            .withColumn("quotes", F.filter("passages", lambda one: one["level"] > 0))
            .drop("lines", "passages"))


def _threads(replies: DataFrame) -> DataFrame:
    """(conv_id, turn, thread) for each row of ``replies`` (conv_id, turn, reply_to).

    Each message looks at the message it replies to, then at where that one looks, so the
    distance doubles every round. Conversations leave once none of their messages moves.
    """
    places, settled = ["conv_id", "turn", "thread"], []
    looking = replies.select("conv_id", "turn", F.col("reply_to").alias("thread"))
    while True:
        further = looking.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("further"))
        moved = checkpointed(looking.join(further, ["conv_id", "thread"], "left").select(
            "conv_id", "turn", F.coalesce("further", "thread").alias("thread"),
            F.col("further").isNotNull().alias("moves")))
        moving = moved.where("moves").select("conv_id").distinct()
        settled.append(moved.join(moving, "conv_id", "left_anti").select(places))
        if moving.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        looking = moved.join(moving, "conv_id", "left_semi").select(places)


def reply_order(messages: DataFrame) -> DataFrame:
    """Messages without their quotes, ordered so that each thread reads from its first message.

    ``messages`` has conv_id, turn, role and text; other columns are not read. Returns
    conv_id, thread (turn of the thread's first message), turn, reply_to (turn of the message
    replied to), role, text and n_quotes, sorted by the first three.

    A message replies to the latest message whose words it quotes at the first level, or else
    at a deeper one. Of several messages with the same words, it is the one that itself quotes
    what stands at the second level, or else the latest before the reply. A message with no
    quote, or with quotes found in no earlier message, starts a thread of its own.
    Null and empty texts give empty ones; repeated rows are all returned.
    """
    parsed = stored(parse_quotes(messages.select("conv_id", "turn", "role", "text")), "messages")
    replies = stored(_replies(parsed), "replies")
    return (parsed.join(replies, ["conv_id", "turn"], "left")
            .join(_threads(replies), ["conv_id", "turn"], "left")
            .select("conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", "reply_to", "role",
                    F.col("own_text").alias("text"), F.size("quotes").alias("n_quotes"))
            .orderBy("conv_id", "thread", "turn"))
