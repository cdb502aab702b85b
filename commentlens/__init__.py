"""commentlens: keyword tagging and reporting for forum comment streams on Spark.

Comments arrive as keyed JSON messages. Each accepted message is tagged against a
keyword dictionary, stored as an analysis row, and reported as category counts and
per-minute keyword trends. Every job is a DataFrame plan, shared by batch and
Structured Streaming.
"""

__version__ = "0.1.0"
