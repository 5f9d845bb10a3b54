"""Generic DataFrame operators: each takes DataFrames and returns DataFrames.

They compose with ``DataFrame.transform`` and never bring table rows to the
Spark driver.
"""
