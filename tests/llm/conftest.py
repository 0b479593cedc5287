"""Small made-up documents with the cases that break text jobs."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, n_removed string, passage int, component string"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("aeiou") + draw.choice("bdklmnrst") for _ in range(draw.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="session")
def make_prose():
    """A function that returns so many made-up words for a seed."""
    return prose


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    base, other = prose(1, 120), prose(2, 90)
    edited = [*base[:50], "changed", *base[51:]]
    return {
        3: " ".join(base),
        4: " ".join(edited),
        5: " ".join(base).upper(),
        6: " ".join(base),
        7: None,
        8: "",
        9: " \t\n ",
        10: "one two",
        11: "one two",
        12: " ".join(other[:40] + base[20:60] + other[40:]),
        13: "\n".join(" ".join(other[i : i + 9]) for i in range(0, 90, 9)),
        14: "Ünïcode 東京 😀 ...\x0b\x0cend",
        15: " ".join(["again and"] * 3000),
        16: "x" * 50_000,
        17: "\n".join([" ".join(other[:9]), "short", " ".join([*other[9:17], "edit"])]),
    }


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts in columns whose names clash with those that operators add."""
    rows = [(i, t, "xx", "mine", 1, "c") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
