"""End-to-end jobs over the project's tables; each takes a SparkSession and the tables folder."""
