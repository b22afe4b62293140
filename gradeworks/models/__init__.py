"""Models trained on the gold layer. Spark aggregates the rows, and only fixed-size statistics are collected."""
