"""Predefined queries that expose every job and report as a function of ``(spark, data_dir)``.

``data_dir`` is a directory containing the six source tables as ``<table>.parquet``. The functions use the settings
in ``standard`` and write any tables and models to an isolated workspace. For other dates, thresholds
or tables, call the underlying operators and plans directly.
"""
