"""Small synthetic test corpora: generated text and the edge-case rows found in real tables."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ré si to vü".split()
COMMON_WORDS = "the of and to in is".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row salt first node group shard slot arc lane rank position content label score words doc "
    "masked findings kept digest count"
).split()


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(COMMON_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    parts, separator = [], ". "
    for _ in range(num_words):
        parts.append(
            generate_word().capitalize() if "." in separator else generate_word()
        )
        parts.append(
            separator := rng.choices([" ", ", ", ". ", ".\n"], [84, 7, 7, 2])[0]
        )
    return "".join(parts).strip()


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from rows with the given column names and Arrow types."""
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return rows.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def make_edge_case_rows(
    long_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, a duplicate row, a duplicate ID and null IDs."""
    return [
        (1001, None),
        (1002, ""),
        (1003, " \n\t "),
        (1004, generate_text(1004, long_words)),
        (1005, generate_text(1005)),
        (1005, generate_text(1005)),
        (1006, generate_text(1006)),
        (1006, generate_text(1007)),
        (None, generate_text(1008)),
        (None, None),
        (-(2**63), "😀 漢字 \x00 ▁ é"),
    ]
