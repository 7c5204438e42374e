"""Job definitions. Each job takes a SparkSession and a data directory and returns a DataFrame.

Jobs that persist data also accept a ``work_dir``. When it is set, they share the panel stored there
and resume from earlier progress; otherwise they write under ``spark.checkpoint.dir``.
"""
