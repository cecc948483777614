"""Ready-made jobs: each reads a folder of tables and runs one operator.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame, using the
operator's default parameters (``as_of`` is the snapshot moment).
"""
