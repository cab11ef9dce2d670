"""Structured Streaming jobs over the credits feed and the request log.

Each job reads its table as a file stream, keeps its progress in a checkpoint
folder (so a restart resumes where it stopped), and writes through sinks that
are safe to replay: a file sink with its commit log, or ``foreachBatch``
writes keyed by the batch id that overwrite only that batch's folder.
"""
