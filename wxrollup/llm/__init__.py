"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames, and a function of
``(spark, data_dir)`` that applies it to the whole table it is meant for.
"""
