"""Built-in queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries compose the library's components with default settings. Those that persist tables write to
a new directory under `spark.checkpoint.dir` and return the data read back from it.
"""
