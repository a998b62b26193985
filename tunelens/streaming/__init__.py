"""Structured Streaming jobs that read Parquet files from inbox folders.

Each job has a `start_...` function that returns its running query and a `read_...` function that
reads its results. The results and the checkpoint share one output folder. Restarting with the
same folder resumes the job without losing or duplicating rows.
"""
