"""quarry: analytics jobs on Spark DataFrames.

Sub-packages:
    sources    readers, parsers and writers for files and tables
    functions  column expressions (half floats, keyed draws, text, geometry)
    operators  reusable DataFrame operators (aggregates, ordering, series, recommenders, models)
    plans      the named jobs, each a function of (spark, data_dir) returning a DataFrame
    streaming  incremental versions of batch jobs on Structured Streaming
"""

__version__ = "0.1.0"
