"""The jobs: each a function of ``(spark, root)`` over the tables under ``root``."""
