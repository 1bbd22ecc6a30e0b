"""Jobs: each reads the stored inputs from a folder, runs on Spark and returns
(or writes, then reads back) its result.  Every job takes ``(spark, data_dir)``
first; the remaining keyword parameters have the defaults a scheduled run uses."""
