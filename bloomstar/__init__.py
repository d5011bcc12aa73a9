"""Order analytics on Spark for a flower and gift seller.

The package loads raw order, customer and product exports, reports their
data-quality problems, cleans them into a star schema (two dimensions and one
order fact), and computes the dashboard figures: sales, margin, order count,
average ticket, monthly / channel / category breakdowns and top-ten rankings,
all filterable by date, channel, category and country.  It also validates web
order forms in bulk or as a stream, appends the accepted ones to the web-order
table with continuing ids, and keeps every reject with its reason.

Layout:

* ``functions``  -- Column expressions (trimming, date parsing, money).
* ``sources``    -- declared schemas, export readers, path-based tables.
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``plans``      -- jobs that read tables, run operators and write results.
* ``streaming``  -- Structured Streaming versions of the intake jobs.
"""

__version__ = "0.1.0"
