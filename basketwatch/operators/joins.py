"""Joins and unions that stay balanced under key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from basketwatch.operators.sizing import HotKeys, is_auto_broadcast_enabled, is_small

# Maximum number of rows to embed in a query plan as a literal.
MAX_LITERAL_ROWS = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, semi or anti join that handles key skew in ``df``.

    The lookup is broadcast if it passes the size check. Otherwise rows with hot keys are salted by
    ``salt_by`` and their lookup rows are replicated for every salt value; other keys are not replicated.
    The salt includes the partition ID to spread out duplicate rows. It is deterministic, so a
    retried task assigns the same salts.
    """
    if is_auto_broadcast_enabled(df.sparkSession) and is_small(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    hot_keys = HotKeys.of(df, on)
    if not hot_keys:
        return df.join(lookup, list(on), how)
    salt = f"pmod(hash({salt_by}, spark_partition_id()), {hot_keys.shards})"
    salted = df.selectExpr("*", f"if({hot_keys.condition}, {salt}, 0) AS _salt")
    replicated = lookup.selectExpr(
        "*",
        f"explode(sequence(0, if({hot_keys.condition}, {hot_keys.shards - 1}, 0))) AS _salt",
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def cross_join_options(df: DataFrame, options: DataFrame) -> DataFrame:
    """Cross join ``df`` with a small configuration table, such as the enabled platforms.

    After a size check, the table is embedded as an array literal and exploded within each partition, without a shuffle.
    """
    json_rows = [
        row[0]
        for row in options.select(F.to_json(F.struct("*"))).take(MAX_LITERAL_ROWS + 1)
    ]
    if len(json_rows) > MAX_LITERAL_ROWS:
        raise ValueError(
            f"A list of {', '.join(options.columns)} has more than {MAX_LITERAL_ROWS} entries"
        )
    return df.select(
        "*",
        F.inline(
            F.from_json(F.lit(f"[{','.join(json_rows)}]"), ArrayType(options.schema))
        ),
    )
