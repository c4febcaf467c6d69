"""Structured Streaming jobs that keep tables current as input files arrive.

Each job reads its input folder as a file stream (new files are picked up in
arrival order), keeps its de-duplication and aggregation state in a checkpoint
below ``spark.checkpoint.dir``, and can be stopped and restarted at any point
without losing or doubling rows.  ``run_available`` processes everything that
is present and returns, which is how the jobs run as scheduled batches.
"""
