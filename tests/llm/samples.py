"""Synthetic texts and small tables for the tests in this package."""

import os
import random

from pyspark.sql import DataFrame, SparkSession

from skyledger.runtime import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "plain words",
    "plain words",
    "I'll say it's ''s and we've 'll\t \n\n  ends  ",
    "naïve café 東京都の天気は晴れ 👩‍👩‍👧 ½ ٣٤ \x00\x1c\x85   x",
    "before<|endoftext|>after <|endoftext|> <|endof",
    "a" * 3001,
    "0" * 777 + " " * 500 + "=" * 999 + "\n" * 301,
]


def sample_dir(scale: str = "sf0.001") -> str:
    """Return the sample data directory for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def random_words(count: int, seed: int) -> list[str]:
    """Generate random words. Lists from different seeds have almost no overlap."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 8)))
        for _ in range(count)
    ]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a DataFrame of ``texts`` with sequential IDs starting at 0, in at most three partitions."""
    return create_literal_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(3)
