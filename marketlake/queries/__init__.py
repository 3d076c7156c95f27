"""Entry points that run each job and report on a data directory as ``name(spark, data_dir)``.

A query that runs a job writes to new tables under the shared directory, then reads them back and
returns the result. To write to your own tables, call the jobs in ``marketlake.plans`` and
``marketlake.streaming``, or use the command line.
"""
