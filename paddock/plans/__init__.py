"""Named jobs and reports. Each takes a SparkSession and the folder holding the landed
tables (one ``<table>.parquet`` per table) and returns a lazy DataFrame."""
