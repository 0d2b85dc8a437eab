"""Builders for small test corpora. All texts, names, addresses and numbers in these tests are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "_place _salt _slice a.b`c block bucket canonical chunk copies digest grade key length number offset possible "
    "rank row shard size span start tie tile vector verdict"
).split() + ["two words"]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame, adding any missing ``CONFLICTING_COLUMN_NAMES`` with a sentinel that must not be read."""
    struct_type = StructType.fromDDL(schema)
    data = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    extra_columns = (
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in struct_type.names
    )
    return (
        spark.createDataFrame(data, struct_type).coalesce(3).select("*", *extra_columns)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def generate_text(rng: random.Random, n_words: int) -> str:
    syllables = "ba ce di fo gu ka lé mi nö pu ra se ti vo zu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with randomly chosen words replaced, deleted or duplicated."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[generate_text(rng, 1)], [""], [words[index]] * 2]
        )
    return " ".join(words)
