"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and an output folder and returns the running query.
The checkpoint is stored in that folder, so a restarted job resumes from it. By default a job processes all
available data and stops; set ``every`` to a trigger interval, such as "1 minute", to keep it running.
"""
