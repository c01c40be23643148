"""kassa: a Spark-native back office for multi-company, multi-branch shops.

Catalogue, stock, sales, purchases, transfers and the cash ledger are kept as
DataFrames; reports run for one branch or for every branch in a single job.
"""
