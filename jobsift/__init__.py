"""Captured job-board pages to a clean, current table of postings, on Spark.

The package turns result pages (or card fields extracted upstream) into one row per job card,
normalises text, dates and links, validates every row and keeps the rejects with their reasons,
then keeps the latest sighting of each job link and upserts it into a stored posting table. The
same functions run on batch tables and on Structured Streaming micro-batches.
"""
