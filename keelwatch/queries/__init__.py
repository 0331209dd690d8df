"""Predefined queries that take a SparkSession and a folder of extracts and return a DataFrame.

Each passes the extracts to an operator or job, with the as-of date and scoring config as optional
arguments. Queries that write tables use a new temporary warehouse under `spark.checkpoint.dir`;
to persist tables, call the job in `keelwatch.plans` or `keelwatch.streaming` with your own
warehouse.

Most queries have an adjacent `.sql` file with the equivalent SQL; see `plain_sql.load_sql`.
"""
