"""Predefined queries: functions of ``(spark, data_dir)`` over the tables in ``sources.tables``.

Each ``*_SQL`` constant is the DuckDB equivalent of the adjacent query, used as a test oracle.
"""
