"""Streaming jobs that incrementally update a table as files arrive in the queue or ledger folder.

Each call processes the files added since the last call with the same ``output`` and returns the
table. If ``every`` sets a trigger interval, such as '1 minute', the job keeps running instead.
Postings can arrive weeks late and must still be included, so no job sets a watermark, and results
don't depend on arrival order or batch boundaries.
"""
