"""Models whose parameters are Spark tables: item embeddings, linear models and attention rankers."""
