"""Entry points for running each job and analysis on a shop's data directory.

Each public function takes a SparkSession and the data directory (see `tillroll.sources.shop`) and
returns a DataFrame. Functions that write tables accept an optional `output` directory, defaulting
to a new one under `spark.checkpoint.dir`. Streaming queries resume when given the same `output`.

The `sql` directory contains equivalent DuckDB queries; see `tillroll.queries.equivalents`.
"""
