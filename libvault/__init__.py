"""libvault: fleet library backup, restore planning and install tracking on Spark.

Every operator is a function from DataFrames to a DataFrame, so a whole fleet of
clusters is processed in one Catalyst plan instead of one cluster at a time.
"""

__version__ = "0.1.0"

BACKUP_ROOT = "dbfs:/lib-backups"
