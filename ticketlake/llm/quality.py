"""Quality rules: how much more a text reads like trusted documents than like the raw corpus.

Words and word pairs hash into :data:`BUCKETS` buckets.  Two multinomials over the buckets are
counted in one pass: one over the trusted documents, one over the whole corpus.  A text's score
is its mean log-likelihood ratio between them, so length does not matter.  The threshold is
the score that nearly all labelled good documents reach, and applies to every document alike.  Everything runs in built-in Spark expressions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 65_536
#: The threshold's rank among the good documents is right to one part in so many.
RANKS = 100_000
#: Share of good labelled documents that the threshold must keep.
KEEP_GOOD = 0.99

SPACE = r"[\x20\x09-\x0D]"


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns that later filters read instead of computing them again.

    Spark rewrites a filter on a derived column in terms of the column's source.  Where that
    lies inside a higher-order function it would be computed per element; columns that come
    out of a generator are left alone.
    """
    return df.select("*", F.inline(F.array(F.struct(*(c.alias(n) for n, c in columns.items())))))


def words_of(text: Column | str) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, SPACE + "+"), "")


#: SQL: how many words lie in a three-word window that occurs twice or more among the word
#: hashes.  Windows are ranked by hash, each with its place; equal neighbours are repeats.
REPEATED_WINDOW_WORDS = """
    CASE WHEN size(windows) = size(array_distinct(windows)) THEN 0
    ELSE element_at(transform(
        array(array_sort(transform(windows, (h, i) -> struct(h, i)))),
        r -> size(array_distinct(flatten(transform(
            filter(sequence(0, size(r) - 1), k -> (k > 0 AND r[greatest(k - 1, 0)].h = r[k].h)
                OR (k < size(r) - 1 AND r[least(k + 1, size(r) - 1)].h = r[k].h)),
            k -> array(r[k].i, r[k].i + 1, r[k].i + 2)))))), 1) END"""


def _runs(size: int) -> Column:
    """Hash of every run of ``size`` neighbouring words, from the words' own hashes."""
    parts = ", ".join(f"hashes[i + {k}]" for k in range(size))
    return F.expr(f"CASE WHEN size(hashes) < {size} THEN array() ELSE "
                  f"transform(sequence(0, size(hashes) - {size}), i -> xxhash64({parts})) END")


def word_hashes(docs: DataFrame) -> DataFrame:
    """doc_id, text, words and the words' hashes; a null text has no words."""
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return computed_once(computed_once(texts, words=words_of("text")),
                         hashes=F.transform("words", lambda word: F.xxhash64(word)))


def text_measures(docs: DataFrame) -> DataFrame:
    """Per document its word hashes, and the counts that simple rules use."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (computed_once(word_hashes(docs), lines=lines, windows=_runs(3))
            .select(
                "doc_id", "hashes", F.size("words").cast("bigint").alias("n_words"),
                F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
                F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
                F.expr(REPEATED_WINDOW_WORDS).cast("bigint").alias("n_repeat_words")))


def ngrams() -> Column:
    """Hashes of the words and of the pairs of neighbouring words."""
    return F.concat("hashes", _runs(2))


def labelled_documents(labels: DataFrame) -> DataFrame:
    """doc_id and good of every labelled document."""
    return (labels.where("doc_id is not null")
            .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
            .agg((F.min(F.coalesce("quality", F.lit(0))) - F.max(F.coalesce("toxic", F.lit(0))) > 0)
                 .alias("good")))


def fit_weights(docs: DataFrame, labelled: DataFrame) -> Column:
    """The log-likelihood ratio of each of the :data:`BUCKETS` buckets, as a constant array."""
    grams = (word_hashes(docs).join(F.broadcast(labelled.where("good")), "doc_id", "left")
             .select(F.coalesce("good", F.lit(False)).alias("good"), F.explode(ngrams()).alias("gram")))
    counts = {r.bucket: r for r in grams.groupBy(_bucket(F.col("gram")).alias("bucket")).agg(
        F.count("*").alias("raw"), F.count_if("good").alias("target")).collect()}
    raw = sum(r.raw for r in counts.values()) + BUCKETS
    target = sum(r.target for r in counts.values()) + BUCKETS
    ratios = (log(((counts[b].target if b in counts else 0) + 1) / target)
              - log(((counts[b].raw if b in counts else 0) + 1) / raw) for b in range(BUCKETS))
    return F.split(F.lit(",".join(f"{x:.12g}" for x in ratios)), ",").cast("array<double>")


def _bucket(gram: Column) -> Column:
    return gram.bitwiseAND(BUCKETS - 1).cast("int")


def score(weights: Column) -> Column:
    """Mean weight of a text's n-grams; 0 for a text without words."""
    total = F.aggregate(ngrams(), F.lit(0.0), lambda done, gram: done + F.get(weights, _bucket(gram)))
    return total / F.greatest(2 * F.size("hashes") - 1, F.lit(1))


def fit_threshold(docs: DataFrame, labelled: DataFrame, weights: Column) -> float:
    """The score that :data:`KEEP_GOOD` of the labelled good documents reach."""
    good = word_hashes(docs.join(F.broadcast(labelled.where("good")), "doc_id", "left_semi"))
    cut = good.select(score(weights).alias("score")).agg(
        F.percentile_approx("score", 1 - KEEP_GOOD, RANKS)).first()[0]
    return float("-inf") if cut is None else cut


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Verdict on every document from simple rules and the log-likelihood ratio.

    ``labels`` has doc_id, quality and toxic (0 or 1); good documents have quality and are not
    toxic.  Returns doc_id, n_words, word_chars (code points in words), n_symbols, n_dup_lines
    (lines equal to an earlier one), n_repeat_words (words in repeated three-word windows),
    base_failed (under 50 words, or over half of them repeated), score and kept.  One row per
    input row; a null or empty text fails.  Without good labelled documents the ratio rejects
    nothing.  Other columns are ignored.
    """
    labelled = labelled_documents(labels)
    # the threshold comes from good documents that the weights have not seen, like most others
    half = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(2)) == 0
    weights = fit_weights(docs, labelled.where(half))
    threshold = fit_threshold(docs, labelled.where(~half), weights)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (text_measures(docs).withColumn("score", score(weights)).drop("hashes")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)))
