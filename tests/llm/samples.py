"""Synthetic documents for the tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkrank.llm.ragged import Ragged

Row = tuple[int | None, str | None]

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo é ü".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "anchor block copies copy count digest features identity kept key label margin node parent"
    " pivot place prediction row size spans statistics trusted uniform version weight _shard"
).split()


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, n_sentences: int) -> str:
    """Generate sentences of random synthetic words."""
    sentences = (
        " ".join(random_words(rng, rng.randint(5, 14))) for _ in range(n_sentences)
    )
    return "".join(
        sentence.capitalize() + rng.choice([". ", ".\n"]) for sentence in sentences
    )


def edge_case_rows() -> list[Row]:
    """Return rows with null, empty, blank and very long texts, a null id and duplicate rows/ids."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 8)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n"),
        (-4, generate_text(rng, 12_000)),
        (-5, "a" * 70_001),
        (None, generate_text(rng, 8)),
        (-6, duplicate_text),
        (-6, duplicate_text),
        (-(2**63), generate_text(rng, 8)),
        (2**63 - 1, generate_text(rng, 8)),
        (2**63 - 1, "日本語 😀\x00"),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame in up to 3 partitions, with conflicting extra columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs = spark.createDataFrame(table).coalesce(3)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def to_ragged(texts: Iterable[str | bytes]) -> Ragged:
    return Ragged.from_arrow(pa.array(list(texts), pa.binary()))
