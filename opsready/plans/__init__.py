"""Jobs over the raw extracts: each takes a SparkSession and the folder that
holds the extracts and returns the job's result DataFrame."""
