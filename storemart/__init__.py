"""storemart: an online-shop star schema built as Spark DataFrame functions.

Raw operational tables (categories, suppliers, products, customers, orders,
order lines, payments, inventory, reviews and order events) are staged,
enriched and turned into dimensions, facts and aggregates.  Every model is a
plain function from DataFrames to a DataFrame, so Catalyst plans the whole
chain: filters and column selections reach the Parquet scan, aggregations are
combined map-side, and adaptive execution picks join strategies at run time.

Layout:

* ``sources``   - declared raw schemas, readers, lookups, JDBC and sinks
* ``functions`` - column expressions shared by the models
* ``operators`` - reusable relational building blocks (calendar, data tests,
  delete-and-insert loads, hierarchy resolution, bounded broadcast)
* ``plans``     - the models themselves: staging, intermediate, marts,
  quality checks and analytics
* ``streaming`` - micro-batch loaders over arriving event files
* ``jobs``      - ready-to-run entry points taking ``(spark, folder)``
"""

__version__ = "0.1.0"
