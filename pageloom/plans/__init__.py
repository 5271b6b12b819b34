"""Job definitions. Each job takes a Spark session and the input table directory, and returns a DataFrame.

Jobs that write output also accept a ``workspace``, which defaults to a new directory under
``spark.checkpoint.dir``. Pass the workspace of an earlier run to resume or repeat that run.
"""
