"""Small tables of invented documents that all tests of this folder build on."""

from __future__ import annotations

import os
import random

import pytest

SYLLABLES = "ta ri mo len ka su de vor ni pa el qui zo ther an".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + rng.choice(["", "", "", ",", ".", ".\n"])
                    for _ in range(words))


PASSAGE = prose(900, 60)


def texts() -> list[str | None]:
    base = prose(1, 200)
    words = base.split(" ")
    near = " ".join(words[:100] + ["changed"] + words[101:])
    odd = [None, "", " \n\t ", "one", "two words", "Ünïcödé   x　 y  ", "a  <|endoftext|> b", "it's 12 345 's",
           "ab" * 3000, "\x00\x1f tail \r\n"]
    return [base, near, base, prose(2, 90) + " " + PASSAGE + " " + prose(3, 50), PASSAGE + "\n" + prose(4, 120),
            prose(5, 3000), prose(6, 80), *odd]


@pytest.fixture(scope="session")
def rows() -> list[tuple[int, str | None]]:
    return list(enumerate(texts()))


@pytest.fixture(scope="session")
def docs(spark, rows):
    """Documents with a null id, a column that clashes with results, and one that clashes with work columns."""
    table = [(i, t, "x", i) for i, t in rows] + [(None, "no id", None, None)]
    return spark.createDataFrame(table, "doc_id bigint, text string, key string, start bigint").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
