"""The jobs: one function per job, each taking ``(spark, base_dir)``.

``base_dir`` is a folder holding one Parquet table per name
(``<base_dir>/<table>.parquet``).
"""
