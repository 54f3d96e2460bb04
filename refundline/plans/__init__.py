"""Jobs of the claims workflow, each a DataFrame plan over the stored tables.

Every public job function has two layers: a core function over DataFrames
(what a pipeline composes) and a ``(spark, tables_dir)`` function that reads
the tables folder and returns the result frame.
"""
