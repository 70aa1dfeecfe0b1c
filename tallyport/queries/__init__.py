"""Entry points for all reports and jobs, each taking a SparkSession and an input directory.

Jobs that write output take its path as ``target``. If omitted, they write to a new directory under
the session's checkpoint directory.
"""
