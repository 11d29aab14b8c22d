"""Operators that prepare web-scale text for training language models.

Each module holds one operator with a general interface over DataFrames, and a
job of the form ``(spark, data_dir)`` that applies it to a whole table of a
data folder. Nothing outside this subpackage imports it.
"""
