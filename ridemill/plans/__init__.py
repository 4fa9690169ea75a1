"""Job definitions. Each takes a SparkSession and an input location, and returns a DataFrame."""
