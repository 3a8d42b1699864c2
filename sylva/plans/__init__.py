"""Whole jobs: each takes ``(spark, data_dir)`` and returns its result table.

``data_dir`` holds the Parquet tables ``cover_observations``,
``cover_predictions``, ``score_requests`` and ``report_lines``.  Jobs that
write tables put them in a fresh folder under ``spark.checkpoint.dir``
unless an output folder is given.
"""
