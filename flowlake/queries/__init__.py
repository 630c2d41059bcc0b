"""Named queries: functions that take a session and an input table folder and return a DataFrame.

See ``flowlake.sources.tables`` for the folder layout. Queries that write data take the target lake
root as ``out``, which defaults to a new lake in the shared checkpoint folder.
"""
