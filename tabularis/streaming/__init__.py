"""Incremental jobs on Structured Streaming.

Each job reads new Parquet files from a source folder, keeps its progress
and its state (for example the keys already seen) in a checkpoint folder,
and writes every micro-batch to ``<output>/<table>/batch_id=<n>`` with
overwrite.  A micro-batch that is replayed after a failure therefore
replaces its own earlier output instead of adding to it, which together with
the checkpointed state gives each input row exactly one effect.  Stopping
and restarting with the same folders resumes where the job left off.

Keep the checkpoint and output folders on storage every executor can reach.
For large state, set the session's state store provider to RocksDB.
"""
