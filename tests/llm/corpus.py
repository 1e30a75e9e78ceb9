"""Helpers for building small test corpora. All words, addresses and numbers are synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

# Force small inputs to use the query plans of a corpus that is too large to broadcast.
LARGE_INPUT_SETTINGS = {
    "spark.fundtally.llm.broadcastRows": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_DEFAULT_EXTRA_COLUMNS = ("row", "odd.name", "utf8_text")
_SYLLABLES = "ba ke li mo nu ra se ti vo wu zé ñi".split()


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_sentence(rng: random.Random, num_words: int = 12) -> str:
    return " ".join(words(rng, num_words)).capitalize() + "."


def generate_prose(rng: random.Random, num_sentences: int) -> str:
    return " ".join(
        generate_sentence(rng, rng.randint(8, 16)) for _ in range(num_sentences)
    )


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy of the word list with random insertions, deletions and substitutions."""
    edited = list(original)
    for _ in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(edited)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        edited[position : position + num_removed] = words(rng, num_added)
    return edited


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", list(rows))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns, plus defaults whose names could break any operator. Each holds its own name."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*names, *_DEFAULT_EXTRA_COLUMNS))
    )


def assert_extra_columns_preserved(df: DataFrame, *names: str) -> None:
    for row in df.collect():
        assert [row[name] for name in (*names, *_DEFAULT_EXTRA_COLUMNS)] == [
            *names,
            *_DEFAULT_EXTRA_COLUMNS,
        ]


def collect_row_counts(df: DataFrame, *exprs: str) -> Counter:
    return Counter(tuple(row) for row in df.selectExpr(*exprs).collect())
