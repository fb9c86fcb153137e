"""Helpers for building synthetic text and small DataFrames in the corpus tests."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowfold.actions import create_summary_df

_SYLLABLES = "ka lo mi ré tu sen dar vi ño pel or ba".split()


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words, varied enough that different seeds share no long n-grams."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    ]


def text_of(*parts: Sequence[str]) -> str:
    """Join the words of all parts into one space-separated string."""
    return " ".join(word for part in parts for word in part)


def replaced(words: Sequence[str], *positions: int) -> list[str]:
    """Return a copy of `words` with placeholders at the given positions."""
    return [f"other{i}" if i in positions else word for i, word in enumerate(words)]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace only, treating None as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    column_names = StructType.fromDDL(schema).names
    return create_summary_df(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


def documents(spark: SparkSession, texts: Iterable[str | None], ids=None) -> DataFrame:
    """Create a (doc_id, text) DataFrame, using sequential IDs from 0 unless `ids` is given."""
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return make_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator uses."""
    return df.withColumns({name: F.lit("clash") for name in column_names.split()})


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
