"""Jobs: each function takes (spark, tables_dir) and returns the DataFrame of one report or table.

``tables_dir`` is a folder holding the input tables as Parquet (``invoice_lines.parquet``,
``score_requests.parquet``, ...). Each module also keeps the reference SQL (DuckDB dialect, over
views named like the tables) for the jobs whose result SQL can state exactly.
"""
