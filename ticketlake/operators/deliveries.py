"""Outbound staff replies: delivery outcome and chat payload per pending message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import display_number, first_filled, is_blank
from ..functions.json import is_image, object_attachments, parse_attachments


def reply_deliveries(messages: DataFrame, tickets: DataFrame, channels: DataFrame) -> DataFrame:
    """Every pending staff reply of a known ticket with its outcome
    (``no_channel``, ``gone`` or ``ready``) and, when ready, the payload: author,
    ticket display number, body, first image and the other files.  No per-run cap."""
    pending = messages.filter(F.col("discord_msg_id") == "pending")
    info = tickets.select(F.col("id").alias("ticket_id"), "channel_id", "ticket_number")
    live = channels.select("channel_id").filter(F.col("channel_id").isNotNull()).distinct() \
        .withColumn("_live", F.lit(True))
    staged = pending.join(info, "ticket_id").join(live, "channel_id", "left")
    outcome = (F.when(F.col("channel_id").isNull(), F.lit("no_channel"))
               .when(F.col("_live").isNull(), F.lit("gone")).otherwise(F.lit("ready")))
    ready = outcome == "ready"
    all_atts = F.coalesce(F.size(parse_attachments("attachments")), F.lit(0))
    atts = object_attachments("attachments")
    images = F.filter(atts, lambda a: is_image(a["name"], a["type"]))
    files = F.transform(F.filter(atts, lambda a: ~is_image(a["name"], a["type"])),
                        lambda a: F.struct(first_filled(a["name"], F.lit("file")).alias("name"),
                                           a["url"].alias("url")))
    body = F.when(~is_blank("content"), F.col("content")) \
        .when(all_atts > 0, F.lit("*Attachment(s)*"))
    return staged.select(
        F.col("id").alias("message_id"), "ticket_id", "channel_id", outcome.alias("outcome"),
        F.when(ready, first_filled("author_tag", F.lit("Staff"))).alias("author"),
        F.when(ready, display_number("ticket_number", "ticket_id")).alias("display"),
        F.when(ready, body).alias("body"),
        F.when(ready, F.try_element_at(images, F.lit(1))["url"]).alias("image_url"),
        F.when(ready, F.coalesce(files, F.array().cast("array<struct<name:string,url:string>>")))
        .alias("files"))
