"""Measure scan and shuffle costs using physical plan operator metrics."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def collect_operator_metrics(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Execute ``df`` and return ``metric`` for each node named ``operator`` in the executed plan."""
    df.collect()
    nodes = _walk_plan_nodes(df._jdf.queryExecution().executedPlan())
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName().strip() == operator
    ]


def _walk_plan_nodes(node) -> Iterator:
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan_nodes(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan_nodes(node.plan())
    else:
        yield node
        for i in range(node.children().size()):
            yield from _walk_plan_nodes(node.children().apply(i))
