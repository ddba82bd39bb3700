"""cauce: batch data pipelines on Spark SQL and MLlib.

The package is a library of plain functions over ``pyspark.sql.DataFrame``:

* ``cauce.sources``   reading and writing CSV, JSON and Parquet, and running SQL;
* ``cauce.functions`` column expressions (text, numbers, dates, arrays, maps) and UDF support;
* ``cauce.operators`` relational helpers, profiling, cleaning, features, models, evaluation, layout;
* ``cauce.plans``     end-to-end jobs over the bank, staff, risk, campaign, outbreak and ML tables;
* ``cauce.streaming`` Structured Streaming versions of the transaction-feed jobs.

Every operator returns a DataFrame (or a small driver-side value such as a fitted model) and never
prints. Work stays in the JVM; Python runs only inside Arrow-batched pandas functions where Spark has
no built-in expression.
"""

__version__ = "0.1.0"
