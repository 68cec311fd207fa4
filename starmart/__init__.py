"""starmart: a PySpark retail sales analytics engine.

It turns a flat pet-shop sales feed (CSV export files or a raw table) into a
star schema -- one sales fact and customer, seller, supplier, store and product
dimensions -- and publishes six report marts with group totals, rankings,
period-over-period change and a rating-to-sales correlation.  Every step is a
lazy DataFrame function built from Spark's own operators.
"""

__version__ = "0.1.0"
