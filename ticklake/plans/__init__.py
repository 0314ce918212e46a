"""Built-in jobs over the input datasets.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write tables also
accept ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. If the result is
expressible in SQL, a DuckDB query of the same name in the job's directory serves as the test reference.
"""
