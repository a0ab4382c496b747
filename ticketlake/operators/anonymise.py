"""Copies of the desk's tables without personal data, for people outside the desk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col
from ..functions.text import redact

#: Per table, the chat ids of people, the free text, and what is left out: names, addresses, files.
PEOPLE = {
    "tickets": ("user_id", "created_by_id", "claimed_by", "closed_by_id"),
    "ticket_messages": ("author_id",),
    "ticket_logs": ("staff_id",),
    "ticket_ratings": ("user_id", "staff_id"),
}
FREE_TEXT = {
    "tickets": ("subject", "description", "close_reason"),
    "ticket_messages": ("content",),
    "ticket_logs": ("details",),
    "ticket_ratings": (),
}
LEFT_OUT = {
    "tickets": ("email", "user_tag", "created_by", "claimed_by_tag", "closed_by", "close_requested_by", "transcript_url"),
    "ticket_messages": ("author_tag", "avatar_url", "attachments"),
    "ticket_logs": ("staff_tag",),
    "ticket_ratings": (),
}
#: Names that log details repeat from the tickets, as JSON fields.
NAME_FIELD = r'("[a-z_]+_tag"\s*:\s*)"(?:[^"\\]|\\.)*"'


def pseudonym(person: str | Column, secret: str) -> Column:
    """The lasting pseudonym of a chat id under one secret; NULL and '' stay."""
    person = col(person)
    digest = F.sha2(F.concat(F.lit(secret), person).cast("binary"), 256)
    return F.when(person != "", F.concat(F.lit("p-"), F.substring(digest, 1, 16))).otherwise(person)


def mask_text(text: str | Column, secret: str) -> Column:
    """Free text with personal data masked, and chat ids (15 to 20 digits) under their pseudonyms."""
    runs = F.regexp_extract_all(redact(text), F.lit("[0-9]+|[^0-9]+"), F.lit(0))
    return F.array_join(F.transform(
        runs, lambda run: F.when(run.rlike("^[0-9]{15,20}$"), pseudonym(run, secret)).otherwise(run)), "")


def anonymised(table: DataFrame, name: str, secret: str) -> DataFrame:
    """The table called ``name`` without its personal data; other columns and all rows stay."""
    if name == "ticket_logs":
        table = table.withColumn("details", F.regexp_replace("details", NAME_FIELD, "$1null"))
    return table.drop(*LEFT_OUT[name]).withColumns(
        {c: pseudonym(c, secret) for c in PEOPLE[name]} | {c: mask_text(c, secret) for c in FREE_TEXT[name]})


def messages_with_customers(messages: DataFrame, tickets: DataFrame) -> DataFrame:
    """Anonymised messages, each with the pseudonym of its ticket's customer."""
    customers = tickets.select(F.col("id").alias("ticket_id"), F.col("user_id").alias("customer"))
    return messages.join(customers, "ticket_id", "left").select(
        "id", "ticket_id", F.col("author_id").alias("author"), "customer", "is_staff", "content", "sent_at")
