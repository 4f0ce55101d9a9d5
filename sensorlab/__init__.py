"""sensorlab: sensor-data analytics as Spark jobs.

Load and clean sensor tables, profile and rebalance classes, compute sliding
window features and distribution summaries, and run feature engineering, PCA,
clustering, regression and classification with their evaluation, all as
distributed DataFrame, Spark SQL, Structured Streaming and ``pyspark.ml`` work.

Subpackages:

* ``sources``   - declared schemas and readers (Parquet, CSV)
* ``functions`` - column helpers: repeatable randomness, text-to-number cleaning
* ``operators`` - reusable DataFrame operators
* ``plans``     - the jobs, one function per job taking ``(spark, base_dir)``
* ``streaming`` - Structured Streaming forms of the ingestion and state jobs
"""

__version__ = "0.1.0"
