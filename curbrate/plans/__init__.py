"""Predefined queries. Each takes a SparkSession and the directory of the input tables.

Queries only select inputs, parameters and columns; the logic lives in the other packages. Queries
that write tables use a new directory under `spark.checkpoint.dir`. If a query can be expressed in
SQL, a `.sql` file with the same name is stored alongside it.
"""
