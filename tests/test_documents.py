"""Laws for the documents without a fixed layout: HTML pages, closing archives,
and the urgency classifier's held-out quality."""

from __future__ import annotations

import os
import re

import models
from pyspark.sql import functions as F
from ticketlake.operators import classifier
from ticketlake.plans import prompts
from ticketlake.sources import schemas
from ticketlake.sources.tables import read_table


def test_priority_classifier_beats_constant_on_holdout(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    tickets = read_table(spark, data_dir, "tickets")
    predictions = prompts.priority_classifier(spark, data_dir)
    rows = predictions.collect()
    assert len(rows) == tickets.count()
    assert all(r.predicted in ("low", "normal", "urgent") and 0 <= r.confidence <= 1 for r in rows)
    recall = {r.truth: r.recall for r in classifier.holdout_recall(predictions, tickets).collect()}
    macro = sum(recall.values()) / 3
    assert macro >= 0.6 and macro > 1 / 3


def test_words_too_rare_for_any_weight_change_no_prediction(spark):
    made_up = spark.range(12_000).select(
        F.format_string("%06x", "id").alias("id"), F.element_at(F.array(*map(F.lit, classifier.PRIORITY_LABELS)),
                                                               (F.col("id") % 3 + 1).cast("int")).alias("priority"),
        F.concat(F.lit("word"), "id").alias("subject"),
        F.concat(F.lit("help "), (F.col("id") * 7 % 11 + F.col("id") % 3).cast("string")).alias("description"))
    tickets = made_up.select(*(made_up[c] if c in made_up.columns else F.lit(None).cast(schemas.TICKETS[c].dataType).alias(c)
                               for c in schemas.TICKETS.fieldNames())).cache()
    model = classifier.train_priority_model(tickets)
    assert len(model.stages[0].vocabulary) < 20
    train = classifier.labelled(tickets).where(~classifier.is_holdout()).withColumn("weight", F.lit(1.0))
    every_word = classifier._pipeline(1).fit(train)
    assert len(every_word.stages[0].vocabulary) > 5000
    found, want = ({r.id: r for r in classifier.predict_priority(m, tickets).collect()} for m in (model, every_word))
    assert all(found[i].predicted == want[i].predicted and abs(found[i].confidence - want[i].confidence) < 0.01 for i in want)
