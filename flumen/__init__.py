"""flumen: stream ingestion and counting jobs on Spark DataFrames.

The library reads message topics (Kafka-style records) and watched directories,
counts words per micro-batch, reports the offsets each batch consumed, archives
messages to day and hour folders, and loads them into last-write-wins
wide-column cell tables. Every job is a DataFrame plan, so the same code runs on
a stored backlog and inside Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
