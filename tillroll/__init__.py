"""tillroll: retail invoice-line analytics on Spark.

The package cleans raw invoice lines from several exports, audits their
quality, describes sales by time, product, customer and country, segments
customers, products and markets, and forecasts daily demand.  Every operator
is a function from DataFrames to DataFrames, so the same call runs on a
laptop or a cluster.

Sub-packages:

* ``sources``    -- readers for the raw exports and the clean table.
* ``functions``  -- column expressions shared by the operators.
* ``operators``  -- cleaning, quality, statistics, sales, clustering and
  time-series operators.
* ``plans``      -- end-to-end jobs composed from operators; each takes a
  Spark session and the folder that holds the source tables.
* ``streaming``  -- incremental versions of the cleaning and daily metrics.
"""

__version__ = "0.1.0"
