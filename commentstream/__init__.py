"""Comment-stream analytics on Spark.

Batch and streaming DataFrame operators for raw JSON comment topics and the
feeds around them: parsing and validation, filters, windowed leaderboards,
spelling correction and sentiment, reply trees, course and log reports, and
restartable archives. See ``commentstream.plans`` for one function per query.
"""

__version__ = "0.1.0"
