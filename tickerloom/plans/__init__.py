"""Named queries, each a function of a session and a folder of `<table>.parquet` inputs.

A query that writes does so in a new warehouse in the shared scratch folder, never beside its
inputs. Where SQL can state a result, a constant beside the query does so independently, in DuckDB's
dialect, and the tests hold the two against each other.
"""
