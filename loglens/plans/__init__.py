"""Jobs over stored tables: each takes a SparkSession and the folder that
holds the tables, reads them with declared schemas and returns the result
DataFrame. Parameters have the documented defaults."""
