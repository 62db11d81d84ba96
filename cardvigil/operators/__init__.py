"""General-purpose DataFrame operators not built into Spark, independent of card and fraud logic."""
