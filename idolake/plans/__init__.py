"""The lake's jobs and reports, each a function of ``(spark, root)``."""
