"""changeflow: change-data-capture analytics on Spark.

Reads a change log of database row changes (transport records carrying JSON
envelopes), decodes it, and derives counts, audits, replicas and histories
from it with the DataFrame and Structured Streaming APIs.
"""

__version__ = "0.1.0"
