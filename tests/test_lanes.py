from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from crashline.operators.lanes import (
    GROUP_ROWS_COLUMN,
    SALT_COLUMN,
    KeySalter,
    with_group_totals,
)
from crashline.operators.skew import build_hot_key_predicate
from crashline.session import ROWS_PER_TASK
from tests.samples import make_df, values

SKEWED_KEYS = ["hot"] * 200 + ["warm"] * 12 + ["pair"] * 2 + ["alone"]


def test_salt_count_scales_with_rows_per_key(spark, as_if_large):
    df = make_df(spark, [*enumerate(SKEWED_KEYS)], "number int, key string")
    counts_df = df.groupBy("key").agg(count("*").alias(GROUP_ROWS_COLUMN))
    salter = KeySalter(counts_df, ["key"])
    replicated, salted = (
        Counter(values(side, "key", SALT_COLUMN))
        for side in (salter.copy(counts_df), salter.deal(df))
    )
    assert Counter(key for key, _ in replicated) == {
        "hot": 40,
        "warm": 3,
        "pair": 1,
        "alone": 1,
    }
    assert (
        set(salted) <= set(replicated)
        and salted.total() == len(SKEWED_KEYS)
        and max(salted.values()) <= 15
    )


def test_group_totals_are_added_to_all_rows_of_groups_matching_having_clause(
    spark, as_if_large
):
    df = make_df(spark, [*enumerate(SKEWED_KEYS)], "number int, key string")
    result = with_group_totals(
        df, ["key"], F.min("number").alias("first"), having="group_rows > 1"
    )
    assert values(result, "number", "first") == [
        (i, SKEWED_KEYS.index(key)) for i, key in enumerate(SKEWED_KEYS[:-1])
    ]


def test_key_exceeding_rows_per_task_is_hot_despite_small_share(spark, set_option):
    set_option(ROWS_PER_TASK, 1000)
    key = expr("if(id % 20000 = 0, -1, id DIV 100)")
    is_hot = build_hot_key_predicate(
        spark.range(22_000_000).select(key.alias("key")), col("key")
    )
    assert values(spark.range(-5, 220_000).toDF("key").filter(is_hot), "key") == [-1]
