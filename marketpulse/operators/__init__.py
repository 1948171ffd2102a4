"""Order-grain roll-ups, keyed merges, integrity checks, approximate
statistics and model inference as Spark operators."""
