"""Ready-to-run jobs over a folder of telemetry tables.

Each public function takes ``(spark, data_dir)``, reads the tables it
needs from ``data_dir/<table>.parquet`` and returns a lazy DataFrame.
"""
