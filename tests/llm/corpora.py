"""Small synthetic corpora for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """anchors bits component digest doc found hash is_revisit kept key lang_pred length lines mask n_words
    node offset original page piece rank row score sequence_id spans start text_sha256 variant word""".split()
SYLLABLES = {
    "de": "sch ung keit ein ch ü ge ver ß ö".split(),
    "en": "th ing er on ly wh ed sh ea ble".split(),
    "ru": "ро ст ни ка ов ть пр ый же ля".split(),
}


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(lit("extra").alias(name) for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]),
    )


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra, conflicting column names that every operator must tolerate."""
    return with_conflicting_columns(make_df(spark, rows, schema).coalesce(3))


def generate_words(rng: random.Random, n_words: int, language: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def text(rng: random.Random, n_words: int, language: str = "en") -> str:
    return " ".join(generate_words(rng, n_words, language))


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> str:
    """Apply `n_edits` random word substitutions, insertions or deletions and return the resulting text."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], generate_words(rng, 1, "de"), [words[index], "the"]]
        )
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def get_shingles(text: str | None) -> list[tuple[str, ...]]:
    words = tokenize_words(text)
    return [
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    ]


def make_edge_case_documents(long_text_words: int = 30_000) -> list[tuple]:
    """Return null and empty texts, null and extreme ids, a duplicate row, one id with two texts, and a long text."""
    rng = random.Random(5)
    duplicate_row = 9003, text(rng, 70)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \n…!? \x00"),
        duplicate_row,
        duplicate_row,
        (9004, text(rng, 60)),
        (9004, text(rng, 61)),
        (None, text(rng, 80, "ru")),
        (None, None),
        (-7, "Café 🦊 ÉTÉ"),
        (2**63 - 1, text(rng, long_text_words, "de")),
    ]
