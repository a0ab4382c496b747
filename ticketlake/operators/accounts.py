"""Customer accounts that belong to one person, told by the e-mail addresses they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import null_if_empty, trim_white
from ..functions.graphs import linked_groups


def linked_accounts(tickets: DataFrame, requests: DataFrame, bans: DataFrame) -> DataFrame:
    """Accounts that share an address with another one, also by way of third accounts.

    Addresses count without case and surrounding white space.  ``banned`` says whether the account
    is on the ban list, ``linked_to_banned`` whether another one of its group is.
    """
    address = null_if_empty(F.lower(trim_white("email")))
    links = (tickets.select("user_id", "email").unionByName(requests.select("user_id", "email"))
             .where("user_id <> ''").select("user_id", address.alias("address"))
             .where("address is not null").distinct())
    groups = linked_groups(links, "user_id", "address")
    banned = bans.select("user_id", F.lit(True).alias("banned")).distinct()
    marked = groups.join(banned, "user_id", "left").withColumn("banned", F.coalesce("banned", F.lit(False)))
    sizes = marked.groupBy("group").agg(F.count("*").alias("accounts"), F.count_if("banned").alias("n_banned"))
    return marked.join(sizes.where("accounts > 1"), "group").select(
        "user_id", F.col("group").alias("group_id"), "accounts", "banned",
        (F.col("n_banned") > F.col("banned").cast("int")).alias("linked_to_banned"))
