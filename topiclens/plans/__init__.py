"""End-to-end jobs and entry points over a folder of tables.

Every entry point named ``<query>(spark, tables_dir)`` reads its input tables
from ``tables_dir`` (``<name>.parquet`` each) and returns a DataFrame without
running it, except where its docstring says it writes and reads back.
"""
