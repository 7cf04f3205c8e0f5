"""admart: a Spark data mart for advertising performance reports.

The library turns raw, repeatedly re-delivered advertising reports into two
daily facts -- ad performance and search terms -- and keeps them current with
an incremental watermark / staging / upsert cycle.  It also extracts reports
to a landing area, loads landed CSV files into the raw layer, and offers
reports and diagnostics over the raw layer and the facts.

Packages:

* ``functions`` -- column expressions: money held in micros, KPIs, text and
  account-id normalisation.
* ``sources``   -- readers and writers: raw tables, gzip CSV landing, staging
  and fact storage, run logs.
* ``operators`` -- reusable DataFrame operators: load windows, newest row per
  key, newest load, account scope, extraction, upsert, validity intervals.
* ``plans``     -- end-to-end jobs built from the operators.
* ``streaming`` -- Structured Streaming versions of ingest and refresh.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
