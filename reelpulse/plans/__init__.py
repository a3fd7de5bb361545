"""Ready-made runs of the library's jobs over the tables of one data folder.

Every plan takes a session and the folder and returns its result. Plans that write take an optional
`work_dir` for their tables, feeds and checkpoints. Streams and upserts carry on from what they find
there; exports need a new folder, since no file is ever overwritten.

Beside each module, a `*_sql` module states the same results independently in DuckDB's SQL, and the
tests compare the two.
"""
