"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

_SYLLABLES = {
    "en": ["th", "er", "ing", "and", "wh", "ly", "sh", "ea", "ou", "ed"],
    "de": ["sch", "ung", "keit", "ü", "ß", "ei", "pf", "zu", "ver", "ö"],
    "ru": ["ст", "но", "ов", "ени", "пр", "ль", "ка", "ый", "ще", "я"],
}

#: Names of the operators' intermediate and output columns.
CLASHING_NAMES = (
    *(
        "row_key",
        "ROW_KEY_",
        "row",
        "rows",
        "data",
        "chunk",
        "block",
        "start",
        "fate",
        "spans",
    ),
    *(
        "kept",
        "fingerprint",
        "leader",
        "score",
        "verdict",
        "item",
        "bin",
        "offset",
        "place",
    ),
    *(
        "_place",
        "_piece",
        "_salt",
        "shard",
        "token",
        "rule",
        "host",
        "family",
        "cell",
        "odd.name",
    ),
    *(
        "findings",
        "runs",
        "collapsed",
        "source_key",
        "size",
        "rate",
        "copy",
        "nearest",
        "point",
    ),
)


def generate_text(seed: object, n_words: int, language: str = "en") -> str:
    """Generate pseudo-words that resemble ``language``. Deterministic for a given seed."""
    rng = random.Random(str(seed))
    syllables = _SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


#: Nulls, blanks, duplicate rows and ids, ties, unusual characters and one very long text.
EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "12345 !!!"),
    (5, generate_text("twice", 40)),
    (5, generate_text("twice", 40)),
    (5, generate_text("same id", 40)),
    (6, generate_text("twice", 40).upper()),
    (None, generate_text("twice", 40)),
    (None, generate_text("no id", 40)),
    (None, None),
    (-7, "naïve Éé 世界 😀 \x00 don't <|endoftext|>\u00a0\u2028\x1c" * 3),
    (2**62, "Naïve Éé 世界 😀 \x00 don't <|endoftext|>\u00a0\u2028\x1c" * 3),
    (8, generate_text("long", 50_000) + " " + generate_text("twice", 40)),
]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text`` with up to three partitions."""
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each missing column in :data:`CLASHING_NAMES`, set to the literal ``mine``."""
    missing_names = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.select("*", *(F.lit("mine").alias(name) for name in missing_names))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
