"""End-to-end jobs. Each takes a SparkSession and the folder holding the
tables (one ``{name}.parquet`` file or folder per table), plus its own
parameters with the defaults the reports use, and returns a DataFrame."""
