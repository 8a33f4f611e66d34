"""gridmart: Spark pipelines for an electric cooperative's back-office data.

The package turns raw extracts (bills, meter reads, service snapshots, weather
history pages, outage-map polls, firewall counter captures and bill files)
into warehouse tables and reports.  Every pipeline is a function from
DataFrames to DataFrames built from the reusable operators in
:mod:`gridmart.operators`; nothing is collected to the Spark driver.

Layout:

* :mod:`gridmart.sources` - declared table schemas, file readers and writers.
* :mod:`gridmart.functions` - column expressions (dates, ZIP codes, sentinels...).
* :mod:`gridmart.operators` - row selection, merges, dictionaries, ordered
  neighbours and graph iterations.
* :mod:`gridmart.plans` - the pipelines, one module per subject area.
* :mod:`gridmart.streaming` - Structured Streaming forms of the incremental loads.
"""

__all__ = ["session"]
