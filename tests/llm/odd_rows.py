"""Small tables with the rows that trip text jobs: nulls, blanks, repeats, very long texts.

All texts are made up for the tests."""

import random

from pyspark.sql import types as T

DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        # Columns whose names the operators use themselves.
        T.StructField("n_tokens", T.StringType()),
        T.StructField("shard", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

WORDS = "the and river stone walks under a bridge of light where children sing old songs about rain".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(WORDS)}{rng.randrange(40)}" for _ in range(words))


def odd_texts() -> list[str | None]:
    copy = prose(1, 120)
    return [
        None,
        "",
        " ",
        " \n\t ",
        "one",
        "two words",
        copy,
        copy,
        copy,
        copy.replace("river", "RIVER"),
        copy + " end",
        prose(2, 60) + "\n" + copy + "\n\n  " + prose(3, 30),
        "same line\nsame line\nsame line",
        "é ü 漢字 🙂 \x1c \x85 \xa0 x",
        "<|endoftext|> between <s> marks",
        "a" * 5000,
        prose(4, 20000),
        "### $$$ 12 34",
    ]


def odd_documents(spark):
    """A dozen and a half odd documents; ids are not in order."""
    texts = odd_texts()
    rows = [
        (7 * i % 101, text, [None, "en", "fr"][i % 3], [None, "web", "books"][i % 3], "x", None, None)
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], DOCS)
