"""Operators for preparing language-model training data on Spark.

Each module holds one operator: a function from DataFrames to a DataFrame that
takes its columns by name and keeps its own parameters. ``jobs`` applies them to
a folder of tables. Nothing else in ``wordtide`` imports this package.
"""
