"""usagepulse: usage analytics for a dashboard server's repository, on Spark.

The library turns the server's audit log (``historical_events``), its request
log (``http_requests``) and six dimension tables into operational metrics:
distinct users per calendar period, hits per project / workbook / view,
view-load latency histograms and session-duration histograms.  Results are
plain DataFrames; the same metrics can be kept current with Structured
Streaming, stored as a table of samples and rendered in the metrics text
format that scrapers read.

Layout:

* ``sources``   - declared schemas, table readers, the JDBC extract, the
                  validating loader and id-keyed batch merges.
* ``functions`` - column expressions: period cutoffs, durations, series keys,
                  number formatting.
* ``operators`` - DataFrame -> DataFrame building blocks (labelling,
                  distinct-user counting, histograms, sessions, enrichment,
                  samples, poll state).
* ``plans``     - the named jobs: read the tables, run the operators.
* ``streaming`` - the incremental versions of the jobs.
* ``sinks``     - snapshot tables and exposition text.
"""

__version__ = "0.1.0"
