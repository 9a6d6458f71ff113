"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames; :mod:`profitmart.llm.queries`
applies them to the tables of a folder. The package must be importable on the
cluster's workers, as most operators run Arrow-batched Python there.
"""
