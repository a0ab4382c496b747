"""Status sets, fallbacks, labels, rounding and formatting as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status labels as the desk writes them, English and Swedish.
OPEN_STATUSES = ("open", "Öppen")
CLOSED_STATUSES = ("closed", "Stängd")
ARCHIVED_STATUSES = ("archived", "Arkiverad")
STATUS_ALIASES = {"open": OPEN_STATUSES, "closed": CLOSED_STATUSES, "archived": ARCHIVED_STATUSES}

# Labels written by the bot and the retention job.
STATUS_OPEN = "Öppen"
STATUS_CLOSED = "Stängd"
STATUS_ARCHIVED = "Arkiverad"

# Unicode White_Space characters, spelled out so Spark and other engines agree.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\u000B\\f\\r \\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_open(status: str | Column = "status") -> Column:
    return col(status).isin(*OPEN_STATUSES)


def is_closed(status: str | Column = "status") -> Column:
    return col(status).isin(*CLOSED_STATUSES)


def is_archived(status: str | Column = "status") -> Column:
    return col(status).isin(*ARCHIVED_STATUSES)


def null_if_empty(c: str | Column) -> Column:
    """'' becomes NULL; everything else is kept."""
    c = col(c)
    return F.when(c == "", F.lit(None)).otherwise(c)


def first_filled(*cols: str | Column) -> Column:
    """The first argument that is neither NULL nor ''; literals may close the list."""
    return F.coalesce(*[null_if_empty(c) for c in cols])


def is_blank(c: str | Column) -> Column:
    """NULL, '' or only white space."""
    c = col(c)
    return c.isNull() | (F.regexp_replace(c, WHITE_SPACE_CLASS + "+", "") == "")


def trim_white(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim keeps tabs)."""
    return F.regexp_replace(col(c), f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def display_number(ticket_number: str | Column = "ticket_number",
                   ticket_id: str | Column = "id") -> Column:
    """'#<number>' unless the number is NULL or 0, else the first 8 characters of the id."""
    n = col(ticket_number)
    return F.when(n.isNull() | (n == 0), F.substring(col(ticket_id), 1, 8)) \
        .otherwise(F.concat(F.lit("#"), n.cast("string")))


def plain_display_number(ticket_number: str | Column = "ticket_number",
                         ticket_id: str | Column = "id") -> Column:
    """Decimal number unless NULL or 0, else the first 8 characters of the id."""
    n = col(ticket_number)
    return F.when(n.isNull() | (n == 0), F.substring(col(ticket_id), 1, 8)) \
        .otherwise(n.cast("string"))


def wait_label(minutes: str | Column) -> Column:
    """'<h>h <m>m' from one hour, else '<m>m'."""
    m = col(minutes)
    return F.when(m >= 60, F.concat(F.floor(m / 60).cast("string"), F.lit("h "),
                                    F.pmod(m, F.lit(60)).cast("string"), F.lit("m"))) \
        .otherwise(F.concat(m.cast("string"), F.lit("m")))


def duration_label(seconds: str | Column) -> Column:
    """'<m>m <s>s' from one minute, else '<s>s'; never hours."""
    s = col(seconds)
    return F.when(F.floor(s / 60) > 0,
                  F.concat(F.floor(s / 60).cast("string"), F.lit("m "),
                           F.pmod(s, F.lit(60)).cast("string"), F.lit("s"))) \
        .otherwise(F.concat(s.cast("string"), F.lit("s")))


def rounded_mean(total: Column, count: Column, digits: int) -> Column:
    """Mean of integers rounded half away from zero, computed exactly in integers.

    ``total`` and ``count`` are the integer sum and count of the values; the result
    is NULL when ``count`` is 0.  Doubles are only produced at the very end, so a
    mean that lies exactly on a rounding boundary is never nudged across it.
    """
    p = 10 ** digits
    num = F.abs(total).cast("long") * (2 * p) + count
    den = count.cast("long") * 2
    scaled = (num - F.pmod(num, den)) / den * F.signum(total)
    return F.when(count > 0, scaled / F.lit(float(p))).otherwise(F.lit(None).cast("double"))


def text_ts(c: str | Column) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss'; NULL prints as ''."""
    return F.coalesce(F.date_format(col(c), "yyyy-MM-dd HH:mm:ss"), F.lit(""))


def or_empty(c: str | Column) -> Column:
    return F.coalesce(col(c).cast("string"), F.lit(""))


def html_escape(c: str | Column, apostrophe: bool = True) -> Column:
    """Escape &, <, >, \" and (optionally) ' for HTML text and attributes."""
    out = F.replace(col(c), F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    out = F.replace(out, F.lit('"'), F.lit("&quot;"))
    if apostrophe:
        out = F.replace(out, F.lit("'"), F.lit("&#39;"))
    return out


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal for a naive ``datetime`` (wall-clock UTC),
    independent of the session and Python time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


_EPOCH = "1970-01-01 00:00:00"
_DAY_US = 86_400_000_000


def epoch_micros(c: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), col(c))


def ntz_from_epoch_micros(us: str | Column) -> Column:
    """Inverse of :func:`epoch_micros`, built from calendar fields so no time zone
    is involved."""
    us = col(us)
    days = F.floor(us / F.lit(_DAY_US))
    rest = us - days * F.lit(_DAY_US)
    day = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
    hours = F.floor(rest / F.lit(3_600_000_000))
    minutes = F.floor(F.pmod(rest, F.lit(3_600_000_000)) / F.lit(60_000_000))
    seconds = (F.pmod(rest, F.lit(60_000_000)) / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                hours.cast("int"), minutes.cast("int"), seconds)


def truncate_to_second(c: str | Column) -> Column:
    """Drop fractions of a second from a zone-less timestamp."""
    us = epoch_micros(c)
    return ntz_from_epoch_micros(us - F.pmod(us, F.lit(1_000_000)))


def whole_minutes(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from start to end, truncated toward zero."""
    return F.timestamp_diff("MINUTE", col(start), col(end))


def whole_hours(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("HOUR", col(start), col(end))
