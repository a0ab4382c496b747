"""Model requests built from tickets and conversations.

Each request is a row (system text, user text, token budget, temperature) ready to
send to a hosted language model; sending is outside this library.  Conversations
are cut per ticket with group-limited windows before they are joined into text,
and the FAQ and template sections are single-row digests of small lookups used as
scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import first_filled, is_open, or_empty, trim_white
from .conversations import conversation_slice, numbered_messages
from .templates import resolved_label, resolved_text

ASSISTANT_SYSTEM_TEXT = (
    "Role: writer at a customer service desk. Every text is checked by an employee before it "
    "goes out. Facts come from the material given; ask about anything that is not in it. Match "
    "the language and tone of the person who wrote in.")
PRIORITY_SYSTEM_TEXT = (
    "Role: triage at a customer service desk. Output: one JSON object and nothing around it.")
SUMMARY_SYSTEM_TEXT = (
    "Role: handover notes for the next shift. Keep them short, neutral and in the language that "
    "the people in the thread use.")
NO_MESSAGES = "(no saved messages yet)"
NO_ENTRIES = "(none)"


def message_line() -> Column:
    """'[STAFF] tag: text' or '[USER] tag: text'; NULL prints as ''."""
    who = F.when(F.coalesce(F.col("is_staff"), F.lit(False)), F.lit("[STAFF] ")) \
        .otherwise(F.lit("[USER] "))
    return F.concat(who, or_empty("author_tag"), F.lit(": "), or_empty("content"))


def _joined_lines(rows: DataFrame, order: str) -> DataFrame:
    """Per ticket, the rows' ``line`` joined with newlines in ``order``."""
    per_ticket = rows.groupBy("ticket_id").agg(
        F.sort_array(F.collect_list(F.struct(order, "line"))).alias("_l"))
    return per_ticket.select("ticket_id", F.array_join(F.transform("_l", lambda x: x["line"]), "\n")
                             .alias("transcript"))


def _request(text: Column, max_tokens: int, temperature: float) -> list[Column]:
    return [text.alias("user_text"), F.lit(max_tokens).cast("int").alias("max_tokens"),
            F.lit(temperature).cast("double").alias("temperature")]


def ai_requests(accepted: DataFrame, categories: DataFrame) -> DataFrame:
    """Accepted new-ticket requests whose category has AI help switched on."""
    ai_on = categories.filter(F.coalesce(F.col("ai_enabled"), F.lit(True))) \
        .select(F.col("name").alias("type")).distinct()
    return accepted.join(ai_on, "type", "left_semi")


def first_reply_prompts(requests: DataFrame) -> DataFrame:
    """A suggested first reply per request: type, subject and description each on
    a line of their own."""
    text = F.concat(
        F.lit("<form>\n"), or_empty("type"), F.lit("\n"), or_empty("subject"), F.lit("\n"),
        or_empty("description"),
        F.lit("\n</form>\nThis form came in a minute ago and nobody has answered yet. Compose the "
              "opening answer: show that the request is understood, give the first step that "
              "helps, and name the details still needed to solve it."))
    return requests.select("ticket_id", F.lit(ASSISTANT_SYSTEM_TEXT).alias("system_text"),
                           *_request(text, 300, 0.6))


def priority_prompts(requests: DataFrame) -> DataFrame:
    """An urgency classification request per new ticket."""
    text = F.concat(
        F.lit("<form>\n"), or_empty("subject"), F.lit("\n"), or_empty("description"),
        F.lit("\n</form>\nDecide how long this can wait. Key `priority`: `urgent` if harm grows by "
              "the hour, `low` if next week is soon enough, `normal` for all else. Key `reason`: "
              "one sentence on what decided it."))
    return requests.select("ticket_id", F.lit(PRIORITY_SYSTEM_TEXT).alias("system_text"),
                           *_request(text, 80, 0.1))


def faq_digest(faq: DataFrame, k: int = 8) -> Column:
    """Scalar: the first ``k`` enabled FAQ entries by (category, title, id), one
    '- title: content' line each, or '(none)'."""
    top = (faq.filter(F.col("enabled") == F.lit(True))
           .orderBy("category", "title", "id").limit(k)
           .select("category", "title", "id", F.concat(
               F.lit("- "), or_empty(first_filled("title", "category")), F.lit(": "),
               or_empty("content")).alias("line")))
    digest = top.agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("category", "title", "id", "line"))),
        lambda x: x["line"]), "\n").alias("d"))
    return F.coalesce(F.nullif(digest.scalar(), F.lit("")), F.lit(NO_ENTRIES))


def template_digest(templates: DataFrame, k: int = 10) -> Column:
    """Scalar: the first ``k`` enabled templates by (sort_order, category, id), one
    '- label: text' line each (resolved columns), or '(none)'."""
    top = (templates.filter(F.col("enabled") == F.lit(True))
           .orderBy(F.col("sort_order").asc_nulls_first(), F.col("category").asc_nulls_first(),
                    "id").limit(k)
           .select("sort_order", "category", "id", F.concat(
               F.lit("- "), resolved_label(), F.lit(": "), resolved_text()).alias("line")))
    digest = top.agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("sort_order", "category", "id", "line"))),
        lambda x: x["line"]), "\n").alias("d"))
    return F.coalesce(F.nullif(digest.scalar(), F.lit("")), F.lit(NO_ENTRIES))


def draft_prompts(tickets: DataFrame, messages: DataFrame, faq: DataFrame,
                  templates: DataFrame) -> DataFrame:
    """A reply-draft request per OPEN ticket from its recent conversation window,
    the FAQ and the reply templates."""
    open_t = tickets.filter(is_open())
    asked = messages.join(open_t.select(F.col("id").alias("ticket_id")), "ticket_id", "left_semi")
    window = conversation_slice(asked, 80, 20).withColumn("line", message_line())
    lines = _joined_lines(window, "position")
    staged = open_t.join(lines.withColumnRenamed("ticket_id", "id"), "id", "left")
    transcript = F.when(F.col("transcript").isNull(), F.lit(NO_MESSAGES)).otherwise(F.col("transcript"))
    staged = staged.select(
        "id", "subject", "category", "type", "description", transcript.alias("transcript"),
        faq_digest(faq).alias("faq"), template_digest(templates).alias("templates"))
    text = F.concat(
        F.lit("<request topic='"),
        or_empty(first_filled("category", "type")), F.lit("'>\n"), or_empty("subject"), F.lit("\n"),
        or_empty("description"), F.lit("\n</request>\n<messages>\n"), F.col("transcript"),
        F.lit("\n</messages>\n<facts>\n"), F.col("faq"),
        F.lit("\n</facts>\n<phrases>\n"), F.col("templates"),
        F.lit("\n</phrases>\n\nAnswer in the customer's language, rely on the facts, reuse a phrase "
              "where it fits, and ask for whatever is still missing."))
    return staged.select(F.col("id").alias("ticket_id"), "transcript", "faq", "templates",
                         *_request(text, 350, 0.45))


def summary_prompts(messages: DataFrame, first: int = 50) -> DataFrame:
    """A summary request per ticket with messages, from its first ``first``
    messages by (sent_at, id)."""
    head = numbered_messages(messages, first).withColumn("line", message_line())
    lines = _joined_lines(head, "position")
    text = F.concat(
        F.lit("<thread>\n"), F.col("transcript"),
        F.lit("\n</thread>\nA colleague takes this over without reading it. Note what the customer "
              "wants, what has been done and what is still open, as 3-5 bullet points."))
    return lines.select("ticket_id", F.lit(SUMMARY_SYSTEM_TEXT).alias("system_text"),
                        "transcript", *_request(text, 300, 0.4))


def collect_model_answers(first_replies: DataFrame, summaries: DataFrame, responses: DataFrame) -> DataFrame:
    """Every prompt (ticket_id) of either kind with the answer the model gave, if it gave one.

    The answer is the latest response that holds any text, trimmed; ``attempts`` counts all of them.
    Prompts without an answer have NULL there and can be sent again.
    """
    prompts = first_replies.select("ticket_id", F.lit("first_reply").alias("kind")).unionByName(
        summaries.select("ticket_id", F.lit("summary").alias("kind")))
    text = trim_white("content")
    given = responses.groupBy("ticket_id", "kind").agg(
        F.count("*").alias("attempts"),
        F.max_by(F.struct("id", text.alias("answer")), F.when(text != "", F.struct("created_at", "id"))).alias("best"))
    return prompts.join(given, ["ticket_id", "kind"], "left").select(
        "ticket_id", "kind", F.col("best.id").alias("response_id"), F.col("best.answer").alias("answer"),
        F.coalesce("attempts", F.lit(0)).alias("attempts"))
