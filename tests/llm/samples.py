"""Small corpora for the tests of this folder; all texts are made up."""

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "the of and river stone garden light seven winter paper green house letter morning sound bridge small water over under".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(draw: random.Random, words: int) -> str:
    return " ".join(draw.choice(WORDS) for _ in range(words))


def corpus(seed: int = 1, size: int = 60) -> list[tuple]:
    """Plain, copied, slightly changed, empty, null, repeated and very long texts."""
    draw = random.Random(seed)
    texts = [sentence(draw, draw.randint(1, 80)) + "\n" + sentence(draw, draw.randint(1, 40)) for _ in range(size)]
    for _ in range(size // 2):
        words = draw.choice(texts).split(" ")
        for _ in range(draw.randint(0, 2)):
            words[draw.randrange(len(words))] = draw.choice(WORDS)
        texts.append(" ".join(words))
    texts += [texts[0], texts[0].upper(), "", "", None, "   \n ", "!", "é É ß", "one two three", sentence(draw, 30_000), "x" * 50_000]
    rows = [(i, t, draw.choice(["en", "de", None]), draw.choice(["a", "b", None]), len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3]]


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """The rows with extra columns whose names the operators also use inside."""
    from pyspark.sql import functions as F

    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.withColumns({c: F.lit("own") for c in ("row", "row_key", "score", "kept", "block", "tokens", "bucket", "digest", "n")})
