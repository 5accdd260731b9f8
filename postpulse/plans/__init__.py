"""Jobs over the stored tables: each function takes (spark, root, ...) and returns a DataFrame.

``root`` is the folder holding the input tables as ``<name>.parquet``.
"""
