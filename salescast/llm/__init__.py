"""Corpus preparation for training language models, on Spark.

Each module holds one operator and the job that runs it over a table folder.
Nothing else in the package imports this subpackage.
"""
