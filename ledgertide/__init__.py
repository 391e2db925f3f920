"""ledgertide: change-data-capture sync of profit records on Spark.

Reads captured database change feeds (batch or streaming), decodes them into typed
changelogs, filters and enriches them against dimension tables, and keeps a keyed
profit-record target up to date through inserts, updates, deletes and restarts.
"""

__version__ = "0.1.0"
