"""Licence notices in documents: a trained paragraph classifier confirmed by templates.

Paragraphs (lines) become sparse counts of hashed words and word pairs.  A multinomial logistic
regression tells licence families from ordinary text; it is trained on notices built from the
templates below and on paragraphs sampled from the corpus.  A predicted family counts only if
its probability reaches :data:`SURE` and one of its templates is largely present; a notice that
the classifier finds without such proof is reported as ``unknown``.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .quality import SPACE, computed_once

#: Usual wordings of the notice of each licence family.
TEMPLATES = {
    "mit": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy"],
    "apache": ["Licensed under the Apache License, Version 2.0."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it under the terms of the "
            "GNU General Public License"],
    "bsd": ["Redistribution and use in source and binary forms are permitted under the BSD License."],
    "cc-by": ["This work is licensed under a Creative Commons Attribution License.",
              "Licensed under CC BY 4.0."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0."],
    "mpl": ["This file is subject to the terms of the Mozilla Public License, version 2.0."],
    "reserved": ["All rights reserved."],
}
OTHER = "text"
#: Corpus paragraphs that the classifier is trained on as ordinary text.
SAMPLE = 5_000
FEATURES = 4_096
#: Least probability of a family, and least share of a template's words that confirms it.
SURE, CONFIRMED = 0.5, 0.8


def paragraph_words(text: Column) -> Column:
    """Lower-case words of a paragraph without the punctuation around them."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.\-]+|[.\-](?=\s|$)", " ")
    return F.array_remove(F.split(plain, SPACE + "+"), "")


def _terms() -> Column:
    return F.expr("""CASE WHEN size(words) < 2 THEN words ELSE concat(words,
        transform(sequence(1, size(words) - 1), i -> concat(words[i - 1], ' ', words[i]))) END""")


def paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph (its number from 0) and text of every line that is not empty."""
    return (docs.select(F.col("doc_id").cast("bigint"), F.posexplode(F.split("text", "\n"))
                        .alias("paragraph", "text")).where(F.col("text").rlike(r"[\p{L}\p{N}]")))


def template_table(spark: SparkSession) -> DataFrame:
    """family and words of every template."""
    rows = [(family, text) for family, texts in TEMPLATES.items() for text in texts]
    return spark.createDataFrame(rows, "family string, text string").select(
        "family", "text", paragraph_words(F.col("text")).alias("words"))


def train(docs: DataFrame):
    """The classifier and its features, fitted on templates and at most :data:`SAMPLE` paragraphs."""
    spark = docs.sparkSession
    templates = template_table(spark)
    chosen = (docs.where("text <> ''").select("doc_id", "text")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE // 10))
    sample = computed_once(paragraphs(chosen).orderBy(F.xxhash64("doc_id", "paragraph")).limit(SAMPLE),
                           words=paragraph_words(F.col("text")))
    # a sampled paragraph that holds a template's wording is no example of ordinary text
    known = templates.agg(F.collect_list("words").alias("known"))
    ordinary = sample.join(F.broadcast(known)).where(~F.exists("known", lambda t: F.size(
        F.array_intersect(t, "words")) >= CONFIRMED * F.size(F.array_distinct(t)))).select("words")
    names = sorted(TEMPLATES)
    label = F.array_position(F.array(*map(F.lit, names)), F.col("family")).cast("double")
    # each template also stands within ordinary words, as notices often do
    around = ordinary.limit(20).select(F.slice("words", 1, 6).alias("around"))
    notices = templates.select("words", label.alias("label"))
    notices = notices.unionByName(notices.join(F.broadcast(around)).select(
        F.concat("words", "around").alias("words"), "label"))
    rows = (notices.withColumn("weight", F.lit(10.0))
            .unionByName(ordinary.select("words", F.lit(0.0).alias("label"), F.lit(1.0).alias("weight"))))
    features = HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features")
    rows = features.transform(rows.withColumn("terms", _terms())).coalesce(1).persist()
    model = LogisticRegression(maxIter=30, regParam=1e-3, weightCol="weight", family="multinomial",
                               standardization=False).fit(rows)
    rows.unpersist()
    return features, model, [OTHER, *names]


def find_licences(docs: DataFrame) -> DataFrame:
    """One row per licence notice: doc_id, paragraph, family, probability and template_share.

    family is ``unknown`` for a notice that no template of the predicted family confirms.
    Documents without notices, with null or with empty texts give no rows; repeated rows give
    repeated notices.  Other columns are ignored.
    """
    features, model, names = train(docs)
    lines = computed_once(computed_once(paragraphs(docs), words=paragraph_words(F.col("text"))),
                          terms=_terms())
    scored = model.transform(features.transform(lines)).where("prediction > 0")
    wording = template_table(docs.sparkSession).groupBy("family").agg(
        F.collect_list("words").alias("templates"))
    share = F.array_max(F.transform("templates", lambda t: F.size(F.array_intersect(t, "words"))
                                    / F.size(F.array_distinct(t))))
    found = (scored.withColumn("family", F.element_at(F.array(*map(F.lit, names)),
                                                      F.col("prediction").cast("int") + 1))
             .withColumn("probability", F.array_max(vector_to_array("probability")))
             .join(F.broadcast(wording), "family").withColumn("template_share", share))
    proven = (F.col("probability") >= SURE) & (F.col("template_share") >= CONFIRMED)
    return found.select("doc_id", "paragraph", F.when(proven, F.col("family")).otherwise("unknown")
                        .alias("family"), "probability", "template_share")
