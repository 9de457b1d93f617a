"""Structured Streaming jobs that process live logs.

Lines can arrive hours late and must still be counted, which rules out a watermark. Without one,
Spark's state store would retain a key for every line indefinitely. State that grows with the log
is therefore stored in Parquet tables, and each micro-batch reads only the part it needs. Writes
are idempotent per batch ID, so a restarted query neither loses nor duplicates data.
"""
