"""Reports for dashboards and notebooks. Each takes a SparkSession and the location of the tables."""
