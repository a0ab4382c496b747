"""Ticket admission jobs: screening, numbering, creation and the whole run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import admission as adm
from ..operators import throttling as th
from ..session import new_run_dir
from ..sources.storage import step
from ..sources.tables import drop_copies, read_table


def _inputs(spark: SparkSession, data_dir: str):
    requests = drop_copies(read_table(spark, data_dir, "ticket_requests"))
    return (requests, read_table(spark, data_dir, "ticket_categories"),
            adm.current_bans(read_table(spark, data_dir, "ticket_actions")),
            read_table(spark, data_dir, "tickets"))


def current_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    return adm.current_bans(read_table(spark, data_dir, "ticket_actions"))


def screened_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return adm.screen_requests(*_inputs(spark, data_dir))


def screen_ticket_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return screened_requests(spark, data_dir).select("ticket_id", "user_id", "ts", "verdict",
                                                     "ban_reason")


def accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return screened_requests(spark, data_dir).filter(F.col("verdict") == "accepted")


def number_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return adm.number_tickets(accepted_requests(spark, data_dir),
                              read_table(spark, data_dir, "tickets")) \
        .select("ticket_id", "ticket_number")


def create_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    numbered = adm.number_tickets(accepted_requests(spark, data_dir),
                                  read_table(spark, data_dir, "tickets"))
    return adm.create_tickets(numbered)


def admit(requests: DataFrame, categories: DataFrame, bans: DataFrame, tickets: DataFrame,
          out_dir: str, cooldown_ms: int = 15_000, max_open: int = 5) -> DataFrame:
    """Whole admission run: cooldown, screening, numbering and creation.

    Each stage whose result feeds two later stages is written once under
    ``out_dir`` (cooldown verdicts, screening), which also lets a rerun with the
    same ``out_dir`` resume after the last finished stage.  Writes the verdict
    table and a new tickets snapshot (the old one plus accepted rows) and returns
    the verdicts.
    """
    spark = tickets.sparkSession
    requests = drop_copies(requests)
    cooled = step(spark, f"{out_dir}/cooldown", lambda: th.cooldown_verdicts(requests, cooldown_ms)
                  .select("ticket_id", "accepted"))
    staged = requests.join(cooled, "ticket_id")
    screened = step(spark, f"{out_dir}/screened", lambda: adm.screen_requests(
        staged.filter(F.col("accepted")).drop("accepted"), categories, bans, tickets, max_open))

    def verdicts() -> DataFrame:
        numbered = adm.number_tickets(screened.filter(F.col("verdict") == "accepted"), tickets)
        rejected = staged.filter(~F.col("accepted")).select(
            "ticket_id", "user_id", F.lit("cooldown").alias("verdict"),
            F.lit(None).cast("long").alias("ticket_number"))
        return screened.join(numbered.select("ticket_id", "ticket_number"), "ticket_id", "left") \
            .select("ticket_id", "user_id", "verdict", "ticket_number").unionByName(rejected)

    result = step(spark, f"{out_dir}/verdicts", verdicts)
    accepted = requests.join(result.filter(F.col("verdict") == "accepted")
                             .select("ticket_id", "ticket_number"), "ticket_id")
    step(spark, f"{out_dir}/tickets",
         lambda: tickets.unionByName(adm.as_ticket_rows(adm.create_tickets(accepted))))
    return result


def admit_ticket_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, categories, bans, tickets = _inputs(spark, data_dir)
    return admit(requests, categories, bans, tickets, new_run_dir(spark, "admission"))
