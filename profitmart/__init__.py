"""profitmart: retail profitability analytics on Spark.

The package turns a liquor chain's sales, purchase, price-catalog, stock and
invoice exports into a star schema (one sales fact and four dimensions) and
answers profit, margin, inventory, purchasing and data-quality questions over
it. Every job is a Spark DataFrame plan: operators take DataFrames and return
DataFrames, and only the jobs in ``profitmart.plans`` and
``profitmart.streaming`` write files.
"""

__version__ = "0.1.0"
