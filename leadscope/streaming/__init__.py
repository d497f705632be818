"""Structured Streaming jobs over delivery files landing in a folder.

Every job reads a folder with Spark's file source (files are picked up in
arrival order, each file whole, each file once), keeps its offsets and
state in a checkpoint folder, and writes through ``foreachBatch`` into one
sub-folder per batch id.  Spark replays a failed batch with the same id
and the same files, and the replay overwrites that batch's folder, so
output is exactly-once across stops and restarts.
"""
