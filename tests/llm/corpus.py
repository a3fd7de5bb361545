"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

# Output and internal column names of the operators, used to test for name collisions.
CONFLICTING_COLUMNS = (
    "score spans words size key rank row kept label node digest bundle quality statistics "
    "identity copies epoch number value start count n_hit item_ids redacted component_id"
).split()


def words(
    count: int, seed: int, syllables: str = "ka lo mi ne su ta ri vo pe da"
) -> list[str]:
    """Generate random words of one to four syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(count)
    ]


def random_prose(count: int, seed: int, **options: str) -> str:
    """Generate `count` random words, grouped into nine-word sentences."""
    tokens = words(count, seed, **options)
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    )


def make_documents(spark, rows, extra_columns: str = ""):
    """Build a three-partition DataFrame of (doc_id, text, *extra_columns) plus CONFLICTING_COLUMNS."""
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            *((name, pa.string()) for name in ["text", *extra_columns.split()]),
        ]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x")))
    )


def sorted_tuples(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
