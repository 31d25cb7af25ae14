"""Binary classifiers, a macro-precision evaluator and random search, on Spark ML."""
