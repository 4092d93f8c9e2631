"""Jobs of the form ``(spark, folder) -> DataFrame`` over a folder of extracts, with SQL stating each result."""
