"""Declared schemas of the desk's tables and event logs.

Every read goes through these, so a file with a drifting physical schema fails
loudly instead of silently changing a column's type.  Timestamps are zone-less
(``timestamp_ntz``): the desk stores wall-clock UTC without an offset.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TICKETS = _struct(
    ("id", S), ("ticket_number", L), ("guild_id", S), ("channel_id", S),
    ("type", S), ("category", S), ("status", S), ("priority", S),
    ("subject", S), ("description", S), ("email", S), ("user_id", S),
    ("user_tag", S), ("created_by", S), ("created_by_id", S), ("claimed_by", S),
    ("claimed_by_tag", S), ("closed_by", S), ("closed_by_id", S), ("close_reason", S),
    ("close_requested_by", S), ("pending_close", B), ("transcript_url", S), ("rating", I),
    ("first_response_at", TS), ("last_reminder_at", TS), ("opened_at", TS), ("closed_at", TS),
)

TICKET_MESSAGES = _struct(
    ("id", L), ("ticket_id", S), ("discord_msg_id", S), ("author_id", S),
    ("author_tag", S), ("avatar_url", S), ("is_staff", B), ("content", S),
    ("attachments", S), ("sent_at", TS),
)

TICKET_LOGS = _struct(
    ("id", L), ("ticket_id", S), ("staff_id", S), ("staff_tag", S),
    ("action", S), ("details", S), ("performed_at", TS),
)

CHAT_ATTACHMENT = _struct(("name", S), ("url", S), ("content_type", S))

CHAT_EVENTS = _struct(
    ("id", L), ("msg_id", S), ("guild_id", S), ("channel_id", S), ("topic", S),
    ("author_id", S), ("author_tag", S), ("avatar_url", S), ("is_bot", B),
    ("role_ids", T.ArrayType(S)), ("can_manage_channels", B), ("content", S),
    ("attachments", T.ArrayType(CHAT_ATTACHMENT)), ("ts", TS),
)

TICKET_ACTIONS = _struct(
    ("seq", L), ("ticket_id", S), ("kind", S), ("source", S), ("actor_id", S),
    ("actor_tag", S), ("status", S), ("priority", S), ("claimed_by", S),
    ("claimed_by_tag", S), ("text", S), ("image_urls", T.ArrayType(S)),
    ("target_user_id", S), ("ts", TS),
)

HTTP_REQUESTS = _struct(
    ("id", L), ("ip", S), ("forwarded_for", S), ("method", S), ("path", S),
    ("status_code", I), ("user_agent", S), ("account_id", S), ("username", S),
    ("chat_id", S), ("chat_tag", S), ("action", S), ("ticket_id", S),
    ("details", S), ("ts", TS),
)

TICKET_REQUESTS = _struct(
    ("ticket_id", S), ("guild_id", S), ("channel_id", S), ("user_id", S),
    ("user_tag", S), ("username", S), ("type", S), ("subject", S), ("email", S),
    ("description", S), ("ts", TS),
)

TICKET_CHANNELS = _struct(("channel_id", S), ("guild_id", S), ("name", S))

TEMPLATE_CHANGES = _struct(
    ("seq", L), ("op", S), ("set_fields", T.ArrayType(S)), ("id", L), ("label", S),
    ("text", S), ("category", S), ("shortcut", S), ("sort_order", S), ("enabled", B),
    ("actor_id", S), ("ts", TS),
)

TICKET_CATEGORIES = _struct(
    ("id", L), ("name", S), ("emoji", S), ("description", S),
    ("discord_category_id", S), ("color", S), ("sort_order", I), ("enabled", B),
    ("ai_enabled", B), ("created_at", TS),
)

REPLY_TEMPLATES = _struct(
    ("id", L), ("label", S), ("text", S), ("title", S), ("content", S),
    ("category", S), ("shortcut", S), ("sort_order", I), ("enabled", B),
    ("created_by_id", S), ("created_by_tag", S), ("created_at", TS), ("updated_at", TS),
)

AI_FAQ = _struct(
    ("id", L), ("title", S), ("content", S), ("category", S), ("enabled", B),
    ("created_at", TS), ("updated_at", TS),
)

AI_CHANNELS = _struct(
    ("channel_id", S), ("channel_name", S), ("enabled", B), ("created_at", TS), ("updated_at", TS),
)

# Panel edits of categories, FAQ entries, AI channels and tickets, in ``seq`` order.
PANEL_CHANGES = _struct(
    ("seq", L), ("target", S), ("op", S), ("set_fields", T.ArrayType(S)), ("category_id", L),
    ("faq_id", L), ("channel_id", S), ("ticket_id", S), ("name", S), ("emoji", S),
    ("description", S), ("discord_category_id", S), ("color", S), ("sort_order", I),
    ("enabled", B), ("ai_enabled", B), ("title", S), ("content", S), ("category", S),
    ("channel_name", S), ("role", S), ("actor_id", S), ("ts", TS),
)

MODEL_RESPONSES = _struct(
    ("id", L), ("ticket_id", S), ("kind", S), ("content", S), ("finish_reason", S), ("created_at", TS),
)

TICKET_RATINGS = _struct(
    ("id", L), ("ticket_id", S), ("user_id", S), ("staff_id", S), ("rating", I),
    ("dm_message_id", S), ("rated_at", TS), ("created_at", TS),
)

BANNED_USERS = _struct(("user_id", S), ("reason", S), ("banned_by", S), ("banned_at", TS))

ADMIN_AUDIT_LOGS = _struct(
    ("request_id", L), ("staff_id", S), ("staff_tag", S), ("action", S),
    ("ticket_id", S), ("ip", S), ("user_agent", S), ("details", S), ("created_at", TS),
)

TABLES: dict[str, T.StructType] = {
    "tickets": TICKETS,
    "ticket_messages": TICKET_MESSAGES,
    "ticket_logs": TICKET_LOGS,
    "chat_events": CHAT_EVENTS,
    "ticket_actions": TICKET_ACTIONS,
    "http_requests": HTTP_REQUESTS,
    "ticket_requests": TICKET_REQUESTS,
    "ticket_channels": TICKET_CHANNELS,
    "template_changes": TEMPLATE_CHANGES,
    "ticket_categories": TICKET_CATEGORIES,
    "reply_templates": REPLY_TEMPLATES,
    "ai_faq": AI_FAQ,
    "ai_channels": AI_CHANNELS,
    "panel_changes": PANEL_CHANGES,
    "model_responses": MODEL_RESPONSES,
    "ticket_ratings": TICKET_RATINGS,
}

# Column defaults of the current schemas, used when an older extract lacks a column.
TICKET_DEFAULTS = {"category": "general", "priority": "normal", "pending_close": False}
TEMPLATE_DEFAULTS = {"category": "General", "sort_order": 0, "enabled": True}
