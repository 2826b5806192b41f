"""Structured Streaming jobs over landing folders of snapshot rows and feed responses.

Every job keeps its progress in a checkpoint folder, so a restart resumes where the
last committed micro-batch ended. Sinks are written per micro-batch to folders named
after the batch id, once (:mod:`feedlens.sinks`), so a batch replayed after a failure
finds its output already committed instead of adding to it.
"""
