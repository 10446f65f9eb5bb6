"""Named queries and jobs. Each query has a DataFrame-level function and a
``*_from_tables(spark, folder)`` form that reads its inputs from a data folder."""
