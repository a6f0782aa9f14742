"""Ready-to-run queries: each takes a SparkSession and a snapshot folder and returns a DataFrame.

Queries never modify the snapshot. Any writes go to a sandbox warehouse in the session's checkpoint
directory. The ``sql`` folder holds independent reference queries for the expected results.
"""
