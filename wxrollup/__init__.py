"""Daily weather summaries on Spark.

Hourly forecast-API replies are validated, the latest usable reply per
location and day is chosen, its parallel hourly arrays are summarised into
the five daily metrics (highest, lowest and mean temperature, total and mean
precipitation), and the results are delivered as typed DataFrames, text
reports with units, CSV exports and an append-only history table.

Layout:
    functions/  column expressions (exact rounding, units, dates, time zones, URLs)
    sources/    table readers and the archive, landing, CSV and history sinks
    operators/  DataFrame -> DataFrame building blocks (validate, choose, summarise)
    plans/      the jobs and reports, each a function of (spark, data_dir)
    streaming/  Structured Streaming jobs over arriving replies and files
"""

__version__ = "0.1.0"
