"""Feed ingest jobs and marts, each a function from DataFrames to a
DataFrame, plus ``*_job(spark, tables_dir)`` wrappers that read a dataset
folder and run the whole job."""
