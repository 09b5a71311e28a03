"""Reports maintained incrementally with Structured Streaming.

Each query reads its main table as a stream and writes to ``work_dir/result``, alongside its
checkpoint. By default it processes all available input and returns the stored result. Rerunning
with the same ``work_dir`` resumes from the checkpoint; without a ``work_dir``, the query starts
over in a scratch directory. A ``Pace`` sets the batch size or keeps the query running.

Late data is never dropped, so there are no watermarks and state never expires. State keyed by
product, event name or post is held in RocksDB. State that grows with the input, such as previously
seen ids, is stored as Parquet in ``work_dir/memory``, and each batch reads only what it needs.
"""
