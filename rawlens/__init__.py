"""rawlens: raw-layer ingestion and data-quality profiling on Apache Spark.

The library loads delivered CSV files into a raw ("bronze") table and answers
the first questions asked of any new table: its schema and size, which keys or
whole rows repeat, how many values are missing, how values are distributed and
which text carries stray spaces. Every operator is a plain function that takes
a DataFrame (and column names) and returns a lazy DataFrame built from Spark's
own expressions, so Catalyst prunes columns, pushes filters into the scan and
plans partial aggregation before every shuffle.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
