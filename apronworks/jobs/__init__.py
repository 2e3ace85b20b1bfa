"""Batch jobs. Each reads a source folder, writes named datasets and returns its main result.

Jobs overwrite their previous output, so they are safe to rerun after an interruption. If no output
folder is given, a new one is created under ``spark.checkpoint.dir``.
"""
