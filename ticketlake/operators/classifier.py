"""Ticket urgency classifier trained on the desk's own labelled tickets.

Text features (words of subject and description, plus the tag customers
put in front of a subject, such as 'akut:' or 'feedback -') feed a class-weighted,
L1-regularised multinomial logistic regression in Spark ML, so training and
scoring are distributed like any other stage.  Tickets whose id ends in 0-3 are
held out from training so quality can be measured on tickets the model never saw.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIORITY_LABELS = ("low", "normal", "urgent")


def priority_text() -> Column:
    return F.lower(F.concat_ws(" ", F.coalesce("subject", F.lit("")),
                               F.coalesce("description", F.lit(""))))


def is_holdout(ticket_id: str | Column = "id") -> Column:
    c = F.col(ticket_id) if isinstance(ticket_id, str) else ticket_id
    return F.substring(c, -1, 1).isin("0", "1", "2", "3")


def subject_prefix() -> Column:
    """The tag customers put before ':' or ' - ' at the start of a subject
    ('akut: ...', 'feedback - ...'), lower-cased, as a one-token array."""
    prefix = F.regexp_extract(F.lower(F.coalesce("subject", F.lit(""))),
                              "^([^:]+?)\\s*(:|\\s-\\s)", 1)
    return F.when(prefix != "", F.array(F.concat(F.lit("prefix:"), prefix))) \
        .otherwise(F.array().cast("array<string>"))


def labelled(tickets: DataFrame) -> DataFrame:
    """Tickets with their label as a number and their tokens: every word, the subject's tag, and
    one token that all have, so that tickets without words are told apart by the rest."""
    label = F.when(F.col("priority") == "low", 0.0).when(F.col("priority") == "normal", 1.0) \
        .when(F.col("priority") == "urgent", 2.0)
    words = F.filter(F.split(priority_text(), "[^\\p{L}\\p{N}!?]+"), lambda w: w != "")
    return tickets.withColumn("label", label).withColumn(
        "tokens", F.concat(F.array(F.lit(" ")), words, subject_prefix()))


#: Strength of the L1 penalty.
PENALTY = 0.03


def rarest_word(tickets: int, heaviest: float) -> int:
    """In how many of ``tickets`` a word must occur before the model can give it any weight.

    A word in the share p of the (weighted) tickets pulls on its standardised weight with
    2 * sqrt(p) at most.  Below the penalty the weight stays exactly zero, so leaving such words
    out changes no prediction, and the model no longer grows with every new misspelling.
    """
    return int(tickets * PENALTY ** 2 / 4 / heaviest) + 1


def _pipeline(least: int) -> Pipeline:
    words = CountVectorizer(inputCol="tokens", outputCol="features", binary=True, minDF=least)
    lr = LogisticRegression(family="multinomial", weightCol="weight", maxIter=30,
                            regParam=PENALTY, elasticNetParam=1.0)
    return Pipeline(stages=[words, lr])


def train_priority_model(tickets: DataFrame) -> PipelineModel:
    """Fit on labelled, non-holdout tickets with inverse-frequency class weights."""
    train = labelled(tickets).filter(F.col("label").isNotNull() & ~is_holdout("id"))
    counts = dict(train.groupBy("label").count().collect())  # three labels
    total = sum(counts.values())
    weights = {label: total / (len(counts) * n) for label, n in counts.items()}
    weight = F.lit(None).cast("double")
    for label, w in weights.items():
        weight = F.when(F.col("label") == label, w).otherwise(weight)
    weighted = train.withColumn("weight", weight)
    return _pipeline(rarest_word(total, max(weights.values(), default=1.0))).fit(weighted)


def predict_priority(model: PipelineModel, tickets: DataFrame) -> DataFrame:
    """``id, predicted, confidence`` for every ticket."""
    scored = model.transform(labelled(tickets).withColumn("weight", F.lit(1.0)))
    probs = vector_to_array("probability")
    labels = F.array(*[F.lit(x) for x in PRIORITY_LABELS])
    return scored.select(
        "id", F.element_at(labels, (F.col("prediction").cast("int") + 1)).alias("predicted"),
        F.array_max(probs).alias("confidence"))


def priority_classifier(tickets: DataFrame) -> DataFrame:
    model = train_priority_model(tickets)
    return predict_priority(model, tickets)


def holdout_recall(predictions: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per-class recall on the holdout tickets (for monitoring the model)."""
    truth = tickets.filter(F.col("priority").isin(*PRIORITY_LABELS) & is_holdout("id")) \
        .select("id", F.col("priority").alias("truth"))
    joined = truth.join(predictions, "id")
    return joined.groupBy("truth").agg(
        (F.count_if(F.col("truth") == F.col("predicted")) / F.count(F.lit(1))).alias("recall"))
