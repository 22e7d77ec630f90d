"""End-to-end jobs: each is a function of a session and the folder holding the input tables.

Every job reads its tables with explicit schemas, runs on Spark from end to
end and returns a DataFrame; jobs that write files put them below the
session's shared folder (``spark.checkpoint.dir``).
"""
