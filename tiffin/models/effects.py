"""Additive models over categorical factors of any cardinality.

A prediction is an intercept plus one effect per factor, such as courier or district. Effects are
fitted by grouped aggregation and applied by joins, so unlike the coefficients of a one-hot
regression they never have to fit on one machine. Unseen or null levels have zero effect.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tiffin.storage.scratch import materialize


class LinkFunction(NamedTuple):
    """SQL expressions relating the linear predictor, ``score``, to the ``label``.

    ``effect`` aggregates the rows of one level, given their score from the other factors. Its
    smoothing constants shrink the effects of rare levels towards zero.
    """

    intercept: str
    effect: str
    prediction: str


_SIGMOID_SQL = "1 / (1 + exp(-score))"
LINK_FUNCTIONS = {
    # Positive label with multiplicative effects. Predicts the median.
    "log": LinkFunction(
        intercept="coalesce(avg(ln(label)), 0)",
        effect="sum(ln(label) - score) / (count(*) + 2)",
        prediction="exp(score)",
    ),
    # Boolean label. An effect is the log ratio of the level's observed odds to its expected odds.
    "logit": LinkFunction(
        intercept="ln((count_if(label) + 1) / (count_if(NOT label) + 1))",
        effect=f"""ln((count_if(label) + 1) / (sum({_SIGMOID_SQL}) + 1))
                   - ln((count_if(NOT label) + 1) / (sum(1 - {_SIGMOID_SQL}) + 1))""",
        prediction=_SIGMOID_SQL,
    ),
}


@dataclass(frozen=True)
class EffectModel:
    """A fitted model. ``effects`` holds a table of ``level`` and ``effect`` for each factor."""

    link: str
    intercept: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls, train_df: DataFrame, label_col: str, factors: Sequence[str], link: str
    ) -> Self:
        """Fit each factor to the residuals of the preceding ones; list the strongest first."""
        df = train_df.select(col(label_col).alias("label"), *factors)
        (intercept,) = df.selectExpr(
            f"double({LINK_FUNCTIONS[link].intercept})"
        ).first()
        effects: dict[str, DataFrame] = {}
        for factor in factors:
            factor_effects = (
                cls(link, intercept, effects)
                ._scored(df.dropna(subset=factor))
                .groupBy(col(factor).cast("string").alias("level"))
                .agg(expr(LINK_FUNCTIONS[link].effect).alias("effect"))
            )
            effects[factor] = materialize(factor_effects, "effects")
        return cls(link, intercept, effects)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add predictions as ``output_col``. ``df`` must contain the factor columns."""
        prediction = expr(LINK_FUNCTIONS[self.link].prediction).alias(output_col)
        return self._scored(df).select(*df.columns, prediction)

    def save(self, path: str) -> None:
        """Save the model to a new directory. Metadata is written last as a completion marker."""
        factor_tables = (
            table.withColumn("factor", lit(name))
            for name, table in self.effects.items()
        )
        effects = reduce(DataFrame.union, factor_tables)
        effects.write.partitionBy("factor").parquet(f"{path}/effects")
        metadata = effects.sparkSession.range(0, 1, 1, 1).select(
            lit(self.link).alias("link"),
            lit(self.intercept).alias("intercept"),
            lit(list(self.effects)).alias("factors"),
        )
        metadata.write.json(f"{path}/description")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        metadata_reader = spark.read.schema(
            "link string, intercept double, factors array<string>"
        )
        link, intercept, factors = metadata_reader.json(f"{path}/description").first()
        effects_reader = spark.read.schema("level string, effect double, factor string")
        effects = effects_reader.parquet(f"{path}/effects")
        tables = {
            name: effects.filter(col("factor") == name).drop("factor")
            for name in factors
        }
        return cls(link, intercept, tables)

    def _scored(self, df: DataFrame) -> DataFrame:
        scored = df.withColumn("score", lit(self.intercept))
        for factor, table in self.effects.items():
            scored = (
                scored.withColumn("level", col(factor).cast("string"))
                .join(table, "level", "left")
                .withColumn("score", expr("score + coalesce(effect, 0)"))
                .drop("level", "effect")
            )
        return scored
