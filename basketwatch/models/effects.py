"""Additive regression on categorical features: a global mean plus one effect per grouping.

Groupings are fitted from coarse to fine, each on the residuals of the previous ones, and the effects
of small groups are shrunk towards zero. Effects are stored as lookup tables rather than a coefficient
vector, so the model scales to millions of addresses. Unseen groups and null keys get a zero effect,
so their predictions fall back to the coarser groupings.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.operators.joins import salted_join
from basketwatch.sources.outputs import OutputFolder
from basketwatch.sources.workspace import materialize


class Grouping(NamedTuple):
    keys: tuple[str, ...]
    # Shrinkage strength: the number of zero-residual pseudo-observations added to each group.
    prior_rows: float = 0

    @property
    def name(self) -> str:
        return "effect_of_" + "_and_".join(self.keys)


@dataclass(frozen=True)
class EffectModel:
    mean: float
    effects: dict[Grouping, DataFrame]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target_col: str,
        groupings: Sequence[Grouping],
        folder: OutputFolder,
    ) -> "EffectModel":
        """Fit the model in a single pass over ``df`` and save it to ``folder``."""
        keys = dict.fromkeys(key for grouping in groupings for key in grouping.keys)
        totals_df = materialize(
            df.groupBy(*keys)
            .agg(
                F.count(target_col).alias("rows"),
                _quantise(F.sum(target_col)).alias("total"),
            )
            .withColumn("cell", F.xxhash64(*keys))
        )
        model = cls(
            totals_df.agg(
                _quantise(F.expr("try_divide(sum(total), sum(rows))"))
            ).first()[0]
            or 0.0,
            {},
        )
        for grouping in groupings:
            shrunk_residual = F.expr(
                f"try_divide(sum(total - rows * prediction), sum(rows) + {grouping.prior_rows})"
            )
            grouped = (
                model.predict(totals_df, "cell")
                .dropna(subset=grouping.keys)
                .groupBy(*grouping.keys)
            )
            effects_df = grouped.agg(_quantise(shrunk_residual).alias(grouping.name))
            model.effects[grouping] = (
                folder.table(grouping.name).replace(effects_df, mean=model.mean).read()
            )
        return model

    @classmethod
    def load(cls, groupings: Sequence[Grouping], folder: OutputFolder) -> "EffectModel":
        tables = {grouping: folder.table(grouping.name) for grouping in groupings}
        return cls(
            tables[groupings[0]].notes()["mean"],
            {grouping: table.read() for grouping, table in tables.items()},
        )

    def predict(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Add ``prediction`` and ``baseline`` columns. The baseline uses only the mean and the first grouping."""
        joined_df = df
        for grouping, effects_df in self.effects.items():
            joined_df = salted_join(
                joined_df, effects_df, grouping.keys, salt_col, "left"
            )
        terms = [
            F.lit(self.mean),
            *(F.zeroifnull(grouping.name) for grouping in self.effects),
        ]
        return joined_df.select(
            *df.columns,
            sum(terms).alias("prediction"),
            sum(terms[:2]).alias("baseline"),
        )


def _quantise(value: Column) -> Column:
    """Round to the nearest multiple of 2^-16 so that sums are exact and independent of row order."""
    return F.rint(value * 2**16) / 2**16
