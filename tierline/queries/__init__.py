"""Ready-to-run jobs and reports over a folder of LTV tables.

Every function takes ``(spark, folder)`` plus keyword parameters with defaults, and
returns a DataFrame. Functions that write (loads, snapshots, publication, streams)
work in a fresh folder under the cluster's shared folder and return what they
read back from the tables they wrote.
"""
