"""Reply templates: label/text resolution over the duplicated legacy columns,
search, autocomplete, repair, key lookup and the keyed change feed.

The template table is a small lookup; the operators that touch large inputs
(``resolve_templates`` over the action log) are equi-joins on a folded key so
Spark can pick a broadcast or shuffle join by measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import WHITE_SPACE_CLASS, first_filled, null_if_empty, trim_white
from ..functions.text import contains_folded, fold_case_accents
from ..sources.schemas import REPLY_TEMPLATES
from ..sources.tables import conform_templates
from .changes import ChangeRules, judged_changes, merge_changes

TEMPLATE_COLUMNS = [f.name for f in REPLY_TEMPLATES.fields]


def resolved_label(prefix: str = "") -> Column:
    """First of label, title, shortcut that is neither NULL nor '', else 'Template #<id>'."""
    p = prefix
    return first_filled(F.col(p + "label"), F.col(p + "title"), F.col(p + "shortcut"),
                        F.concat(F.lit("Template #"), F.col(p + "id").cast("string")))


def resolved_text(prefix: str = "") -> Column:
    return F.coalesce(first_filled(F.col(prefix + "text"), F.col(prefix + "content")), F.lit(""))


def normalize_templates(templates: DataFrame) -> DataFrame:
    """Resolved label and text in ``label``/``text``; ``title``/``content`` fall back
    to them when empty.  Idempotent."""
    label = resolved_label()
    text = resolved_text()
    return templates.select(
        "id", label.alias("label"), text.alias("text"),
        F.coalesce(first_filled("title"), label).alias("title"),
        F.coalesce(first_filled("content"), text).alias("content"),
        *[c for c in TEMPLATE_COLUMNS if c not in ("id", "label", "text", "title", "content")])


def search_templates(templates: DataFrame, search: str | None = None,
                     category: str | None = None, enabled: bool | None = None) -> DataFrame:
    """Literal, case- and accent-blind search over the raw label, title, text,
    content and shortcut, in display order (sort_order, category, resolved label,
    id), numbered from 1."""
    df = templates
    if category is not None:
        df = df.filter(F.col("category") == category)
    if enabled is not None:
        df = df.filter(F.col("enabled") == F.lit(enabled))
    if search:
        cond = F.lit(False)
        for c in ("label", "title", "text", "content", "shortcut"):
            cond = cond | contains_folded(c, search)
        df = df.filter(cond)
    df = df.withColumn("_label", resolved_label()).withColumn("_text", resolved_text())
    order = [F.col("sort_order").asc_nulls_first(), F.col("category").asc_nulls_first(),
             F.col("_label").asc(), F.col("id").asc()]
    # Templates are a bounded lookup; numbering them in one ordered window is cheap.
    return df.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "id",
        F.col("_label").alias("label"), F.col("_text").alias("text"), "category", "sort_order")


def template_autocomplete(templates: DataFrame, typed: str, limit: int = 25) -> DataFrame:
    """Enabled templates whose label (label, else title, else shortcut, else
    'Template #<id>') contains the typed text ignoring case, first ``limit``."""
    label = F.coalesce(first_filled("label", "title"), F.col("shortcut"),
                       F.concat(F.lit("Template #"), F.col("id").cast("string")))
    df = (templates.filter(F.col("enabled") == F.lit(True))
          .withColumn("_label", label)
          .filter(F.instr(F.lower("_label"), F.lit(typed.lower())) > 0))
    order = [F.col("sort_order").asc_nulls_first(), F.col("_label").asc(), F.col("id").asc()]
    top = df.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "id", F.col("_label").alias("label"))


def backfill_template_columns(templates: DataFrame) -> DataFrame:
    """Fill each empty twin column from its partner, in order: label from title,
    title from label, text from content, content from text.  Idempotent."""
    def fill(target: str, source: str) -> Column:
        empty = F.col(target).isNull() | (F.col(target) == "")
        return F.when(empty & F.col(source).isNotNull(), F.col(source)).otherwise(F.col(target))

    df = templates.withColumn("label", fill("label", "title"))
    df = df.withColumn("title", fill("title", "label"))
    df = df.withColumn("text", fill("text", "content"))
    df = df.withColumn("content", fill("content", "text"))
    return df.select(*TEMPLATE_COLUMNS)


def resolve_templates(lookups: DataFrame, templates: DataFrame) -> DataFrame:
    """Answer each lookup ``(seq, key)`` with the enabled template whose raw label,
    title or shortcut equals the key ignoring case and accents; lowest id wins.

    The three candidate keys are exploded into one folded key column, turning the
    disjunctive match into a single equi-join.
    """
    keys = (templates.filter(F.col("enabled") == F.lit(True))
            .select("id", resolved_text().alias("resolved_text"),
                    F.explode(F.array("label", "title", "shortcut")).alias("k"))
            .filter(F.col("k").isNotNull())
            .select("id", "resolved_text", fold_case_accents("k").alias("_fk")))
    best = keys.groupBy("_fk").agg(F.min(F.struct("id", "resolved_text")).alias("_t"))
    out = lookups.withColumn("_fk", fold_case_accents("key")).join(best, "_fk", "left")
    return out.select("seq", "key", F.col("_t.id").alias("template_id"),
                      F.col("_t.resolved_text").alias("text"))


def conform_and_backfill(templates: DataFrame) -> DataFrame:
    """An older template extract brought up to the current columns, then repaired."""
    return backfill_template_columns(conform_templates(templates))


def template_change_rules() -> ChangeRules:
    """Panel rules for reply templates: label and text are trimmed and required,
    and each also fills its legacy twin column; an empty category becomes
    'General'; a shortcut keeps only [a-z0-9_-]; a sort order is the leading
    signed integer of the input, else 0; a NULL enabled flag means off."""
    sort_digits = F.regexp_extract(F.coalesce("sort_order", F.lit("")),
                                   f"^{WHITE_SPACE_CLASS}*([+-]?[0-9]+)", 1)
    shortcut = F.regexp_replace(trim_white(F.lower("shortcut")), "[^a-z0-9_-]", "")
    return ChangeRules(
        key="id",
        columns=TEMPLATE_COLUMNS,
        fields={
            "label": trim_white("label"),
            "text": trim_white("text"),
            "category": F.coalesce(null_if_empty(trim_white("category")), F.lit("General")),
            "shortcut": null_if_empty(shortcut),
            "sort_order": F.coalesce(sort_digits.try_cast("int"), F.lit(0)),
            "enabled": F.coalesce("enabled", F.lit(False)),
        },
        required=("label", "text"),
        checked=("label", "text"),
        targets={"label": ("label", "title"), "text": ("text", "content")},
        insert_defaults={"category": F.lit("General"), "sort_order": F.lit(0),
                         "enabled": F.lit(True)},
        on_insert={"created_by_id": F.col("actor_id"), "created_at": F.col("ts"),
                   "updated_at": F.col("ts")},
        updated_at="updated_at",
    )


def merge_template_changes(templates: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the panel's keyed template change feed in ``seq`` order and return the
    resulting table."""
    return merge_changes(templates, changes, template_change_rules())


def rejected_template_changes(templates: DataFrame, changes: DataFrame) -> DataFrame:
    """seq and reason of the changes that lack the label or the text they need."""
    judged = judged_changes(templates, changes, template_change_rules())
    return judged.where("_rejected").select("seq", F.lit("label or text missing").alias("reason"))


def spoken_text(c: str) -> Column:
    """Text in lower case with each run of white space as one blank and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(c), WHITE_SPACE_CLASS + "+", " "))


def template_candidates(messages: DataFrame, templates: DataFrame, tickets: int = 3) -> DataFrame:
    """Staff answers sent in ``tickets`` or more tickets whose text no template holds.

    Case and spacing do not matter.  Spark first reduces the messages to distinct pairs of text
    and ticket, and of text and author, so an answer that makes up much of the log is counted
    from partial counts rather than gathered.
    """
    answers = messages.where("is_staff").select(
        spoken_text("content").alias("text"), "ticket_id", "author_id", "sent_at").where("text <> ''")
    held = templates.select(F.explode(F.array(spoken_text("text"), spoken_text("content"))).alias("text"))
    return (answers.groupBy("text").agg(F.count_distinct("ticket_id").alias("tickets"),
                                        F.count_distinct("author_id").alias("staff"), F.max("sent_at").alias("last_sent"))
            .where(F.col("tickets") >= tickets).join(held, "text", "left_anti"))


# Reference SQL (DuckDB), used to test ``template_candidates``.
TEMPLATE_CANDIDATES_SQL = r"""
WITH held AS (SELECT unnest([text, content]) AS t FROM reply_templates),
spoken AS (
  SELECT trim(regexp_replace(lower(t), '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS text,
         ticket_id, author_id, sent_at, stored
  FROM (SELECT content AS t, ticket_id, author_id, sent_at, false AS stored FROM ticket_messages WHERE is_staff
        UNION ALL SELECT t, NULL, NULL, NULL, true FROM held))
SELECT text, count(DISTINCT ticket_id) AS tickets, count(DISTINCT author_id) AS staff, max(sent_at) AS last_sent
FROM spoken WHERE text <> '' GROUP BY text HAVING count(DISTINCT ticket_id) >= 3 AND NOT bool_or(stored)
"""
