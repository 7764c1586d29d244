"""Jobs: each takes a SparkSession and the folder of stored tables and returns a DataFrame."""
