"""Structured Streaming jobs. Each takes a ``Site``, processes available data, and stops.

On restart, a job resumes from its checkpoint. Transactions may arrive weeks late and must still be
counted, so no watermark can safely expire state. Only state that grows with the bank's entities is
therefore kept in Spark's state store. State that grows with transaction volume is kept in Parquet
tables, where a micro-batch touches only the data affected by its late-arriving rows.
"""
