"""eventide: load, parse and analyse archives of tab-delimited world-event records on Spark.

The package turns raw event lines into flat or nested typed tables, converts them to JSON
lines or Parquet, and answers counts, grouped aggregates, sorts, top-k reports, graph
metrics and streaming summaries with the DataFrame API.

Layout:

* ``functions`` - Column builders: field splitting, number and string readers, structs.
* ``sources``   - Readers for text files, year ranges, zip archives and JSON lines.
* ``operators`` - Reusable DataFrame operators: schemas, parsers, top-k with ties, graphs.
* ``plans``     - The jobs themselves, each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming jobs with restartable, exactly-once sinks.
"""

__version__ = "0.1.0"
