"""Column expressions that use only Spark built-ins and also work on streaming DataFrames."""
