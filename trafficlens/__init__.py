"""Web-traffic and e-commerce analytics on Spark DataFrames.

Given three tables -- visits (``web_sessions``), the pages viewed in them
(``web_pageviews``) and the orders placed in them (``web_orders``) -- the
package reports traffic sources, session-to-order conversion, weekly and
per-device trends, top, entry and exit pages, bounce rates, landing-page
tests and conversion funnels.

Every analysis is a plain function from DataFrames to a DataFrame built
only from Spark built-ins, so Catalyst plans it and the same code runs on a
laptop or a cluster.  ``trafficlens.jobs`` wraps each analysis as a job of
``(spark, base_dir)`` that reads the tables from a folder.
"""

__version__ = "0.1.0"
