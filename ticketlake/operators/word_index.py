"""Word index of conversations: which tickets hold a word, in how many messages, and when last."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def plain_text(text: str) -> str:
    """Lower-case text without accents or other marks, canonically decomposed."""
    text = text.lower()
    if text.isascii():
        return text
    return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M")


@F.pandas_udf(T.StringType())
def _plain(texts: pd.Series) -> pd.Series:
    return texts.map(plain_text, na_action="ignore")


#: Characters of message text whose words one task sorts.
TASK_TEXT = 8 << 20


def conversation_index(tickets: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per word and ticket: messages with the word, and the latest of them.

    Words are runs of letters and digits; case and accents don't matter, and no word is left out.
    Messages of unknown tickets are.  Decomposing needs Python, as Spark has no function for it.
    """
    known = messages.select("ticket_id", "content", "sent_at").where("content is not null").join(
        tickets.select(F.col("id").alias("ticket_id")).distinct(), "ticket_id", "left_semi")
    words = F.array_distinct(F.regexp_extract_all(_plain("content"), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))
    # more text makes more parts, not larger ones; they are in order, so the index is written as it is grouped
    parts = 1 + (messages.agg(F.sum(F.length("content"))).first()[0] or 0) // TASK_TEXT
    return known.select("ticket_id", "sent_at", F.explode(words).alias("word")).repartitionByRange(
        parts, "word", "ticket_id").groupBy("word", "ticket_id").agg(
        F.count("*").alias("messages"), F.max("sent_at").alias("last_sent"))


def write_index(index: DataFrame, path: str) -> DataFrame:
    """Write the index, whose parts are in order, so that a look-up skips all files but those with the word.

    A word of very many tickets spreads over several files.
    """
    index.sortWithinPartitions("word", "ticket_id").write.parquet(path)
    return index.sparkSession.read.parquet(path)
