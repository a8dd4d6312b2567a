"""Named jobs. Each is a function ``(spark, data_dir) -> DataFrame`` that reads the
input tables from ``data_dir`` and returns the job's result."""
