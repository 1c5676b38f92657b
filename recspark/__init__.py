"""recspark: daily product recommendations for advertisers, built on Spark.

The package turns raw advertising logs (ad impressions/clicks and product
page views, landed as CSV files in one folder per log day) into two ranked
lists per active advertiser and serving day -- TopCTR (click-through rate)
and TopProduct (views) -- and keeps them in a date-partitioned store that
serving queries read.

Layout:
  functions/  column expressions (log day from a file path, CTR, hashing)
  operators/  DataFrame -> DataFrame building blocks (filters, counts,
              ranking, models, merge, serving queries, quality reports)
  sources/    readers and writers (tables, landed CSV logs, the store,
              stage files, JDBC, the synthetic load-test generator)
  plans/      whole jobs: the daily/range/backfill run and table reports
  streaming/  incremental refresh and running counts as files land

``python -m recspark`` runs the daily, range, backfill and refresh jobs from
the command line.
"""

__all__ = ["schemas"]
