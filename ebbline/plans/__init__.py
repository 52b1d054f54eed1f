"""Job definitions. Each job takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that persist tables also take `out_dir`, which defaults to a new shared scratch directory. For each job
with an exact result, `sql/` holds a DuckDB reference query that the tests compare against.
"""
