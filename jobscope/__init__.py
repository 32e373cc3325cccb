"""jobscope: job-board crawl analytics on Apache Spark.

The package turns downloaded result pages and job-detail JSON into posting
tables, cleans them into snapshots, and ranks pay, locations, skills and
keywords across any number of snapshots at once.

Layout:
    sources/    declared-schema readers and writers (tables, downloader output, Parquet
                store and catalog, JDBC, HTML cards, log and word-list files)
    functions/  Column expressions (salary parsing, labels, URLs, times, percentages)
    operators/  DataFrame -> DataFrame operators (cleaning, aggregates, reports, history,
                ordering, ingest, text, logs, catalog)
    plans/      named jobs that read a folder of tables and run operators end to end
    streaming/  Structured Streaming versions of the ingest and log jobs
    cli         ``python -m jobscope``: list, run a job, ingest into a store
"""

SNAPSHOT_KEY = ("keyword", "search_time")
