"""Incremental jobs on Structured Streaming.

Files land in a folder; each job reads new files as a stream, keeps its
progress (and any aggregation state) in a checkpoint folder, and resumes
after a stop without losing or repeating a file. Nothing is dropped for
arriving late: there is no watermark, so state is kept per key for as long as
the job runs, which the keys' bounded counts (terms, answers, deliveries,
lines) allow.
"""
