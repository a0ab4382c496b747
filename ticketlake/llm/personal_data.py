"""Personal data in texts: e-mail and network addresses, card and telephone numbers.

Strict patterns with their checks (digits, ranges, check digits) give the certain spans.  Wider
generators also propose whatever looks similar, such as addresses with national letters, telephone
numbers without a country code or short card numbers.  Gradient-boosted trees judge those by
their format and by the words around them.  The trees learn from the corpus itself: a proposal on
top of a certain span of its kind is right; one on a span of another kind, a date or a number with
a wrong check digit is not.  One half of all labelled proposals trains the trees; the other half,
which they have not seen, sets for each kind the score from which on a proposal is accepted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .blocks import blocks
from .graphs import written

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
#: Share of accepted proposals that must be right among labelled ones held out from training.
PRECISION = 0.98

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![\w.])\(?[0-9][0-9 ()./:-]*[0-9](?!\w)")
_DATE = re.compile(r"(?:[0-9]{4}([-./])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-./])[0-9]{1,2}\2[0-9]{4})(?:[ :.0-9]*)")
_FIRST_GROUP = re.compile(r"\(?([0-9]{1,4})[ ).-]+")
#: Words near a number that speak for a telephone, for a card, and for neither.
_CONTEXT = [re.compile(words) for words in (
    "tel|phone|call|fax|mobil|whatsapp|sms|appel", "card|visa|credit|debit|karte|carte|tarjeta|kort",
    r"order|invoice|ref|isbn|version|serial|bestell|factur|\bid\b|\bn[or]\b|[#$€£%=]", "mail|contact|write|kontakt")]
_SPAN = "struct<kind:int,start:int,stop:int>"


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    return (sum(map(int, digits[-1::-2])) + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything that fits a strict pattern and its checks, by kind and start."""
    spans, free = [], 0
    for domain in _DOMAIN.finditer(text) if "@" in text else ():
        start = domain.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            free = domain.end()
            spans.append((EMAIL, start, free))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((IP, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            spans.append((CARD, *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_digits(m[0])) <= 15:
            spans.append((PHONE, *m.span()))
    return spans


def _features(text: str, kind: int, start: int, stop: int, digits: str) -> list[float]:
    span, before = text[start:stop], text[max(0, start - 30):start].lower()
    groups = [len(g) for g in re.findall("[0-9]+", span)] or [0]
    domain = span.partition("@")[2]
    return [float(x) for x in (
        kind, len(span), len(digits), len(groups), groups[0], max(groups), groups[-1], len(set(digits)),
        int(digits[:1] or 0), passes_luhn(digits) if digits else 0, *map(span.count, " -./:("),
        domain.count("."), len(domain.rpartition(".")[2]), sum(not c.isalnum() for c in span),
        *(bool(words.search(before)) for words in _CONTEXT))]


def proposals(text: str, certain: list[tuple[int, int, int]]) -> list[dict]:
    """Spans that look like personal data, with features and a label: 1 right, 0 wrong, -1 unknown."""
    found = []

    def propose(kind: int, start: int, stop: int, wrong: bool, digits: str) -> None:
        over = [k for k, a, b in certain if a < stop and start < b]
        label = int(kind in over) if over else 0 if wrong else -1
        found.append({"kind": kind, "start": start, "stop": stop, "label": label,
                      "features": _features(text, kind, start, stop, digits)})

    for m in _NUMBER.finditer(text):
        digits = _digits(m[0]) if m.end() - m.start() >= 7 else ""
        if 13 <= len(digits) <= 19:
            propose(CARD, *m.span(), not passes_luhn(digits), digits)
        elif 7 <= len(digits) <= 12:
            wrong = bool(_DATE.fullmatch(m[0]))
            propose(PHONE, *m.span(), wrong, digits)
            # numbers are also written without their first group, the country or area code
            code = _FIRST_GROUP.match(m[0])
            if code and len(digits) - len(code[1]) >= 7:
                propose(PHONE, m.start() + code.end(), m.end(), wrong, digits[len(code[1]):])
    at, end = text.find("@"), 0
    while at >= 0:
        start = stop = at
        while start > end and (text[start - 1].isalnum() or text[start - 1] in _LOCAL):
            start -= 1
        while stop + 1 < len(text) and (text[stop + 1].isalnum() or text[stop + 1] in "-."):
            stop += 1
        end = stop + 1
        while text[end - 1] in "-.":
            end -= 1
        if start < at < end - 1:
            propose(EMAIL, start, end, "." not in text[at:end], "")
        at = text.find("@", max(end, at + 1))
    return found


def _scan(docs: DataFrame) -> DataFrame:
    """doc_id, the certain spans and the proposals of each text, with a number for each row."""
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())])
    proposal = pa.struct([*span, ("label", pa.int32()), ("features", pa.list_(pa.float64()))])

    def rows(batches) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            certain, proposed = [], []
            for text in block.rows.column("text").to_pylist():
                spans = certain_spans(text or "")
                certain.append([dict(zip(("kind", "start", "stop"), s)) for s in spans])
                proposed.append(proposals(text or "", spans))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(certain, pa.list_(span)), pa.array(proposed, pa.list_(proposal))],
                ["doc_id", "certain", "proposed"])

    scanned = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        rows, f"doc_id bigint, certain array<{_SPAN}>, "
              f"proposed array<{_SPAN[:-1]},label:int,features:array<double>>>")
    return written(scanned.select(F.monotonically_increasing_id().alias("row"), "*"), "personal-data")


def _accepted(table: DataFrame) -> DataFrame | None:
    """row and added: the unlabelled proposals that the trees accept; None without examples of both kinds."""
    every = table.select("row", F.inline("proposed"))
    labelled = every.where("label >= 0")
    if labelled.select("label").distinct().count() < 2:
        return None
    examples = written(labelled.select(
        "kind", F.col("label").cast("double").alias("label"), array_to_vector("features").alias("features"),
        (F.pmod(F.xxhash64("start", "row"), F.lit(2)) == 0).alias("held_out")), "examples")
    training = examples.where("not held_out")
    if training.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(maxIter=15, maxDepth=4, seed=1).fit(training)

    def scored(rows: DataFrame) -> DataFrame:
        return trees.transform(rows).withColumn("score", F.round(vector_to_array("probability")[1], 2))

    # per kind, the lowest score above which nearly all labelled proposals are right
    steps = scored(examples.where("held_out")).groupBy("kind", "score").agg(
        F.sum("label").alias("right"), F.count("*").alias("all")).collect()  # at most 101 scores a kind
    accept = F.lit(False)
    for kind in range(len(KINDS)):
        right = total = 0
        threshold = None
        for step in sorted((s for s in steps if s.kind == kind), key=lambda s: -s.score):
            right, total = right + step.right, total + step["all"]
            if step.score > 0.5 and right >= PRECISION * total:
                threshold = step.score
        if threshold is not None:
            accept |= (F.col("kind") == kind) & (F.col("score") >= threshold)
    unknown = every.where("label < 0").withColumn("features", array_to_vector("features"))
    return scored(unknown).where(accept).groupBy("row").agg(
        F.collect_list(F.struct("kind", "start", "stop", "score")).alias("added"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans of every row of ``docs`` (doc_id, text).

    ``spans`` is an array of kind (one of :data:`KINDS`), start, stop (code points, end exclusive)
    and certain (a strict pattern found it), in the order of the kinds, then of the starts.  Of
    accepted proposals that overlap, the one with the highest score stays, of equals the first.
    Null and empty texts, and an empty table, hold nothing; repeated rows are judged one by one.
    A corpus without both right and wrong examples gets its certain spans only.
    """
    table = _scan(docs)
    accepted = _accepted(table)

    def named(spans: Column, certain: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                     s["stop"].alias("stop"), F.lit(certain).alias("certain")))

    spans = named(F.col("certain"), True)
    if accepted is not None:
        table = table.join(accepted, "row", "left")
        best = F.filter("added", lambda s: ~F.exists("added", lambda o: (
            (o["start"] < s["stop"]) & (s["start"] < o["stop"])
            & ((o["score"] > s["score"]) | ((o["score"] == s["score"]) & (o["start"] < s["start"]))))))
        spans = F.array_sort(F.concat(spans, F.coalesce(named(best, False), F.array())))
    names = F.array(*map(F.lit, KINDS))
    return table.select("doc_id", F.transform(spans, lambda s: F.struct(
        names[s["kind"]].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"),
        s["certain"].alias("certain"))).alias("spans"))
