"""Query plans: each function takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``:
``track_lines``, ``replay_lines``, ``products`` and ``engagement_totals``.
"""
