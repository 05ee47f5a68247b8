"""Streaming jobs that incrementally update scores, accuracy metrics, categories and models.

Each job takes a streaming DataFrame and a ``state_dir`` for its checkpoint and output table. Restarting with
the same directory resumes from the checkpoint. Functions that take ``(spark, data_dir)`` run a job over all
currently available files of a table.
"""
