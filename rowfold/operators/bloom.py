"""A distributed Bloom filter stored as a table, so it never has to fit on one machine.

Each key sets a few bits within one 64-bit word (a blocked Bloom filter; see Putze, Sanders and
Singler, 2007). The filter is built by aggregating on the word index and probed by joining on it.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from rowfold.functions.sql import named
from rowfold.sources.files import read_json, write_json

# BITS_PER_KEY and NUM_PROBES give a false positive rate of about 0.7%.
BITS_PER_KEY = 14
NUM_PROBES = 6
WORDS_PER_ROW = 1024

_BITSET_SCHEMA = "row_no bigint, words array<bigint>"


def _with_bit_positions(df: DataFrame, key_expr: str, num_words: int) -> DataFrame:
    """Add each key's word index and its bit mask within that word."""
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
        for n in range(NUM_PROBES)
    )
    hashed = df.select("*", *named(_hash=f"xxhash64({key_expr}, 'bits')"))
    return hashed.select(
        "*",
        *named(_word_no=f"pmod(xxhash64({key_expr}), {num_words})", _mask=mask_expr),
    )


@dataclass(frozen=True)
class BloomFilter:
    """A persisted Bloom filter, compact enough to transfer when the full key set is not."""

    rows: DataFrame
    words: int
    key_type: str

    @classmethod
    def write(cls, df: DataFrame, key_col: str, path: str) -> Self:
        """Build a filter from `key_col` and write it to the new directory `path`."""
        spark = df.sparkSession
        num_words = df.count() * BITS_PER_KEY // 64 + WORDS_PER_ROW
        zero_words = spark.range(num_words).selectExpr("id AS _word_no", "0L AS _mask")
        packed = (
            _with_bit_positions(df, key_col, num_words)
            .select("_word_no", "_mask")
            .unionByName(zero_words)
            .groupBy("_word_no")
            .agg(*named(word="bit_or(_mask)"))
            .groupBy(*named(row_no=f"_word_no DIV {WORDS_PER_ROW}"))
            .agg(*named(words="sort_array(collect_list(struct(_word_no, word))).word"))
        )
        packed.write.option("parquet.enable.dictionary", "false").parquet(
            f"{path}/words"
        )
        layout = {
            "words": num_words,
            "key_type": df.schema[key_col].dataType.simpleString(),
        }
        write_json(spark, f"{path}/layout.json", layout)
        return cls.read(spark, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Load a filter previously written by this or another application."""
        layout = read_json(spark, f"{path}/layout.json")
        return cls(spark.read.schema(_BITSET_SCHEMA).parquet(f"{path}/words"), **layout)

    def surely_absent(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return rows whose key is definitely absent. False positives omit a few absent keys."""
        words = self.rows.selectExpr(
            "row_no", "posexplode(words) AS (place, _word)"
        ).selectExpr(f"row_no * {WORDS_PER_ROW} + place AS _word_no", "_word")
        return (
            _with_bit_positions(df, f"CAST({key_col} AS {self.key_type})", self.words)
            .join(words, "_word_no")
            .filter("_word & _mask != _mask")
            .select(*df.columns)
        )
