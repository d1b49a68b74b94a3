"""Looking into plans that have run."""


def count_shuffled_rows(rows, column: str) -> int:
    """Run a plan, and count the rows that carried ``column`` through any shuffle."""

    def below(node) -> int:
        if "QueryStage" in node.nodeName():
            return below(node.plan())
        moved = node.nodeName() == "Exchange" and column in node.schema().simpleString()
        own = node.metrics().apply("shuffleRecordsWritten").value() if moved else 0
        return own + sum(
            below(node.children().apply(n)) for n in range(node.children().size())
        )

    rows.collect()
    return below(rows._jdf.queryExecution().executedPlan().executedPlan())
