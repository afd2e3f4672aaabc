"""casework: analytics over coded yearly case-record files, built on Spark DataFrames.

The package reads delivered case extracts (delimited and fixed-width), loads them idempotently, unpivots
repeated event columns, decodes codes through code lists, matches statutes by prefix, rolls the decoded
cases up into a dashboard cube and answers the dashboard's filtered count, rate, comparison and trend
questions over it.

Layout:
    functions/  column expressions (code normalisation, dates, labels, formatting)
    sources/    readers and writers (tables, layouts, fixed-width files, versioned stores)
    operators/  DataFrame -> DataFrame building blocks (dedupe, decode, unpivot, prefix match, cube ...)
    plans/      whole jobs taking (spark, base_dir) and returning a DataFrame
    streaming/  Structured Streaming jobs over delivered case rows
"""

__version__ = "0.1.0"
