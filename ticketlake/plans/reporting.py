"""Statistics, ticket list and conversation jobs over a folder of desk tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ..operators import conversations as conv
from ..operators import accounts, admission, listing, service, similar, stats, word_index
from ..session import new_run_dir
from ..sources.tables import read_table
from . import DEFAULT_AS_OF


def _tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tickets")


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticket_messages")


def overview(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return stats.overview(_tickets(spark, data_dir), as_of)


def count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.count_by_category(_tickets(spark, data_dir))


def count_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.count_by_status(_tickets(spark, data_dir))


def top_staff(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return stats.top_staff(_tickets(spark, data_dir), k)


def daily_opened(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                 days: int = 14) -> DataFrame:
    return stats.daily_opened(_tickets(spark, data_dir), as_of, days)


def backlog_by_day(spark: SparkSession, data_dir: str,
                   as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return stats.backlog_by_day(_tickets(spark, data_dir), as_of)


def message_load_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.message_load_by_hour(_messages(spark, data_dir))


def staff_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.staff_performance(_tickets(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.user_profiles(_tickets(spark, data_dir))


def open_ticket_counts(spark: SparkSession, data_dir: str, max_open: int = 5) -> DataFrame:
    return stats.open_ticket_counts(_tickets(spark, data_dir), max_open)


def last_message(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return conv.last_message(_tickets(spark, data_dir), _messages(spark, data_dir), as_of)


def first_staff_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return conv.first_staff_replies(_tickets(spark, data_dir), _messages(spark, data_dir))


def staff_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return conv.staff_response_times(_messages(spark, data_dir))


def ticket_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return conv.ticket_detail(_tickets(spark, data_dir), _messages(spark, data_dir),
                              read_table(spark, data_dir, "ticket_logs"))


def conversation_slice(spark: SparkSession, data_dir: str, first: int = 80,
                       last: int = 20) -> DataFrame:
    return conv.conversation_slice(_messages(spark, data_dir), first, last) \
        .select("ticket_id", "message_id", "position", "sent_at")


def page_messages(spark: SparkSession, data_dir: str, order: str = "DESC", page: int = 1,
                  limit: int = 200) -> DataFrame:
    return conv.page_messages(_messages(spark, data_dir), order, page, limit)


def page_tickets(spark: SparkSession, data_dir: str, sort: str = "priority", order: str = "asc",
                 page: int = 2, limit: int = 25) -> DataFrame:
    return listing.page_tickets(_tickets(spark, data_dir), sort, order, page, limit)


def filter_tickets(spark: SparkSession, data_dir: str, status: str | None = "closed",
                   date_from: date | None = date(2025, 5, 1),
                   date_to: date | None = date(2025, 6, 30),
                   search: str | None = "NERE") -> DataFrame:
    out = listing.filter_tickets(_tickets(spark, data_dir), status=status, date_from=date_from,
                                 date_to=date_to, search=search)
    return out.select("id", "ticket_number", "status", "priority", "user_tag", "subject",
                      "opened_at")


def stale_tickets(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                  threshold: int = 30, limit: int = 10) -> DataFrame:
    return listing.stale_tickets(_tickets(spark, data_dir), _messages(spark, data_dir), as_of,
                                 threshold, limit)


def reminders_due(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                  threshold: int = 30, cooldown: int = 30) -> DataFrame:
    return listing.reminders_due(_tickets(spark, data_dir), _messages(spark, data_dir),
                                 read_table(spark, data_dir, "ticket_channels"), as_of,
                                 threshold, cooldown)


def similar_solved_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar.similar_solved_tickets(read_table(spark, data_dir, "tickets"))


def repeat_contacts(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return service.repeat_contacts(_tickets(spark, data_dir), as_of)


def time_to_close(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return service.time_to_close(_tickets(spark, data_dir), as_of)


def priority_answer_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return service.priority_answer_review(read_table(spark, data_dir, "ticket_actions"), _tickets(spark, data_dir))


def ticket_forecast(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return service.ticket_forecast(_tickets(spark, data_dir), as_of.date())


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.linked_accounts(_tickets(spark, data_dir), read_table(spark, data_dir, "ticket_requests"),
                                    admission.current_bans(read_table(spark, data_dir, "ticket_actions")))


def conversation_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the word index of all conversations and returns it."""
    index = word_index.conversation_index(_tickets(spark, data_dir), read_table(spark, data_dir, "ticket_messages"))
    return word_index.write_index(index, f"{new_run_dir(spark, 'conversation-index')}/words")
