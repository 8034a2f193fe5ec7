"""A propensity model that predicts the probability of an event's outcome from categorical factors.

Each factor value, such as a user or a product, has an additive effect on the baseline log-odds. The effect is
estimated from the value's historical rate, smoothed towards the global rate with ``prior_weight``
pseudo-observations. Unseen values have no effect.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.plans.lineage import materialize
from eventweir.plans.salting import SaltingPlan


@dataclass(frozen=True)
class PropensityModel:
    """``effects`` holds ``factor``, ``value`` and ``effect`` per observed value; a null factor marks the intercept."""

    effects: DataFrame
    factors: Sequence[str]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        factors: Sequence[str],
        label_col: str,
        prior_weight: float = 10,
    ) -> PropensityModel:
        """Fit the model on examples with string ``factors`` columns and a boolean ``label_col``."""
        grouped = examples.unpivot(label_col, list(factors), "factor", "value").groupBy(
            "factor", "value"
        )
        counts = materialize(
            grouped.agg(F.count("*").alias("seen"), F.count_if(label_col).alias("hits"))
        )
        total, positives = (
            counts.filter(F.col("factor") == factors[0])
            .select(F.sum("seen"), F.sum("hits"))
            .first()
        )
        global_rate = ((positives or 0) + 1) / ((total or 0) + 2)
        intercept = math.log(global_rate / (1 - global_rate))

        odds = (F.col("hits") + prior_weight * global_rate) / (
            F.expr("seen - hits") + prior_weight * (1 - global_rate)
        )
        effects = counts.select(
            "factor", "value", (F.log(odds) - intercept).alias("effect")
        )
        intercept_row = examples.sparkSession.range(0, 1, numPartitions=1).select(
            F.lit(intercept).alias("effect")
        )
        return cls(
            effects.unionByName(intercept_row, allowMissingColumns=True), factors
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability of the outcome."""
        log_odds = F.lit(self.effects.filter("factor IS NULL").first()["effect"])
        scored = df
        for factor in self.factors:
            factor_effects = self.effects.filter(F.col("factor") == factor).select(
                "value", "effect"
            )
            scored = SaltingPlan.plan([factor], df).join(
                scored, factor_effects.toDF(factor, f"_effect_{factor}"), "left"
            )
            log_odds += F.coalesce(f"_effect_{factor}", F.lit(0.0))
        return scored.select(*df.columns, (1 / (1 + F.exp(-log_odds))).alias("score"))
