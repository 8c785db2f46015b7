"""Named jobs over the stored tables.  Each public job takes
``(spark, data_dir)`` and returns a DataFrame; the transformation it wraps
takes DataFrames, so it also runs on streams or on other inputs."""
