"""Incremental versions of the filter over call and read files arriving in a folder.

All streams use the same pattern: a file source read with the declared
schema, ``foreachBatch`` writing each micro-batch's pre-aggregated (or
landed) rows to a folder named after the micro-batch id, and a final
batch read that merges those folders. The stream's checkpoint records which
files each micro-batch holds, and a replayed micro-batch overwrites its own
folder, so a restart never counts anything twice.
"""
