"""sylva: multiclass classification of forest-cover survey tables on Spark.

The package loads and validates labelled map-cell observations, reshapes
their one-hot groups, makes repeatable splits and samples, profiles the
classes, trains and tunes decision trees and random forests with
``pyspark.ml``, evaluates scored cells and mines benchmark run logs.

Layout:

* ``sylva.sources``   - readers for the observation tables and CSV field files
* ``sylva.functions`` - reusable column expressions
* ``sylva.operators`` - DataFrame -> DataFrame building blocks
* ``sylva.plans``     - whole jobs that take ``(spark, data_dir)``
* ``sylva.streaming`` - Structured Streaming jobs over the same feeds
"""

__all__ = ["presets"]
