"""Streaming jobs that incrementally update output tables as new sales and customer files arrive.

Each job processes the available files, checkpoints to its output directory and returns the stored
result. Rerun it with the same ``output_dir`` to ingest new files or resume after an interruption; each
row is counted exactly once. With a trigger ``interval``, such as ``"1 minute"``, it keeps running instead.
No watermarks are used, because a sale must be counted no matter how late it arrives.
"""
