"""Prefilter join inputs with a Bloom filter to avoid shuffling rows that cannot match.

When a key table is too large to broadcast, Spark shuffles the entire table it is joined to, however few rows match.
The keys are therefore hashed into a bounded bitmap, which is broadcast instead. Results are unaffected: there are no
false negatives, and the join removes false positives. The false positive rate is 3% for a million keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, expr, lit

from crashline.session import will_be_broadcast

_MOST_WORDS = 1 << 19


def split_by_possible_match(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches for `keys_df` and definite non-matches.

    Every column of `keys_df` must exist in `rows` with the same type.
    """
    hash_sql = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = expr(f"pmod({hash_sql} >> 6, {_MOST_WORDS})")
    bit_mask = expr(f"1L << int({hash_sql} & 63)")
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined_df = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    # A null-tolerant predicate preserves the outer join, so Spark cannot reorder a later join ahead of it.
    might_match = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.filter(might_match).drop(*bitmap.columns), joined_df.filter(
        ~might_match
    ).drop(*bitmap.columns)


def prefiltered_semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join on all columns of `keys_df`, prefiltering `rows` so that few unmatched rows are shuffled."""
    candidates = (
        rows
        if will_be_broadcast(keys_df)
        else split_by_possible_match(rows, keys_df)[0]
    )
    return candidates.join(keys_df, keys_df.columns, "left_semi")
