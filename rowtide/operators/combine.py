"""Union DataFrames and aggregate rows with signed amounts."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions.constraints import any_of


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def make_sum_merge(*sum_columns: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that sums `sum_columns`, grouping by all other columns.

    Groups whose sums are all zero are dropped, so a row can be retracted by adding its negation.
    """

    def merge(df: DataFrame) -> DataFrame:
        keys = [name for name in df.columns if name not in sum_columns]
        sums = (
            F.sum(name).cast(df.schema[name].dataType).alias(name)
            for name in sum_columns
        )
        return (
            df.groupBy(*keys)
            .agg(*sums)
            .filter(any_of(F.col(name) != 0 for name in sum_columns))
        )

    return merge
