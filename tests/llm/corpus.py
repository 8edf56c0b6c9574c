"""Small test corpora. All texts, names and identifiers are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "É é     😀 \x00 İ\x1f\x85",
    "x" * 70_000,
    " ".join(f"w{n * n % 50_021}" for n in range(120_000)),
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = [
    "id",
    "row",
    "key",
    "pos",
    "bin",
    "KEPT",
    "score",
    "spans",
    "shard",
    "copy",
    "a.b",
]


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and ``extra_schema`` columns in up to three partitions."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return spark.createDataFrame(rows, schema).coalesce(3).checkpoint()


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "map(1, 2) AS tags",
    )


def assert_input_columns_preserved(
    result_df: DataFrame, replaced_columns: list[str]
) -> None:
    """Assert that input columns pass through unchanged, except those replaced by output columns."""
    names = [name.lower() for name in result_df.columns]
    assert len(names) == len(set(names))
    row = result_df.drop("text").first().asDict()
    assert {name for name in CONFLICTING_COLUMNS if row.get(name) != "mine"} == set(
        replaced_columns
    )


def generate_zipf_words(
    rng: random.Random, n_words: int, vocab_size: int = 3000
) -> list[str]:
    """Generate words with Zipf-like frequencies, as in natural language."""
    ranks = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return [
        "".join("bakedimonu"[int(digit)] for digit in f"{rank}71") for rank in ranks
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_zipf_words(
            rng, rng.randint(0, 1)
        )
    return words
