"""Shuffle metrics from a completed query's physical plan."""

from __future__ import annotations

from pyspark.sql import DataFrame


def exchange_metrics(df: DataFrame, metric_name: str) -> list[int]:
    """Return ``metric_name`` for each Exchange node in the executed plan of ``df``, in post-order."""

    def collect_metrics(plan) -> list[int]:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return collect_metrics(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return collect_metrics(plan.plan())
        values = [
            value
            for i in range(plan.children().size())
            for value in collect_metrics(plan.children().apply(i))
        ]
        return (
            [*values, plan.metrics().apply(metric_name).value()]
            if plan.nodeName() == "Exchange"
            else values
        )

    return collect_metrics(df._jdf.queryExecution().executedPlan())
