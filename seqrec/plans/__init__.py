"""End-to-end jobs. Each takes (spark, data_dir) -- the folder holding the tables as
``<name>.parquet`` -- and returns the result DataFrame.  Jobs that must also write
tables write them under the session's shared checkpoint folder."""
