"""Operations for preparing language-model training data at cluster scale.

Each module holds one operation as functions over DataFrames, and a thin job
function ``(spark, tables_dir)`` that applies it to its stored table.
"""
