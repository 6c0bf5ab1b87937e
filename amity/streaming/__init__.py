"""Structured Streaming jobs that keep results current as input files arrive.

Each job reads a folder as a file stream, keeps its progress in a checkpoint
folder and applies every micro-batch with ``foreachBatch``. Results are keyed
tables kept as a change log (``keyed_log``): a batch writes the rows it changed
under its own batch id, so a batch replayed after a failure overwrites its own
output instead of adding to it, and a restart neither loses nor repeats input.
"""
