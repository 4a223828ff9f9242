"""Job entry points: functions that take a SparkSession and a data directory and return a DataFrame.

Jobs that write output also accept `output_dir`. If it is omitted, the job uses a new subdirectory
of the path configured in `spark.checkpoint.dir`.
"""
