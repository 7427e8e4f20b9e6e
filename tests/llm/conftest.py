from __future__ import annotations

import random

import pytest

# Invented texts: null, empty, wordless, short, repeated, very long, odd white space.
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string"


def _texts() -> list[str | None]:
    draw = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)] + ["It's", "Straße", "naïve", "中文", "x,", "y."]

    def text(n: int) -> str:
        return " ".join(draw.choice(vocabulary) for _ in range(n))

    base, passage = text(120), text(45)
    near = base.split(" ")
    near[60] = "changed"
    return [
        None,
        "",
        " \n\t ",
        "one two",
        "One TWO",
        base,
        base,
        " ".join(near),
        f"{text(30)}\n{passage}\n{text(30)}",
        f"{text(80)} {passage}",
        f"{passage} {passage}",
        text(9000),
        "ab" * 3000,
        "a  b   c \n \n d<|endoftext|> e\x1cf g ",
        "same line\n" * 30,
        "² ½ Ⅷ",
        "GELİ. İ! ΟΔΟΣ.",
        *[text(draw.randrange(1, 200)) for _ in range(40)],
    ]


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    return [(3 * i, t) for i, t in enumerate(_texts())]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with an extra column whose name a result also uses."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 2}", len(t or ""), "own") for i, t in texts]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3, "doc_id")


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")
