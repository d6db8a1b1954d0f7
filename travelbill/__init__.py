"""travelbill: billing of travel-agency bookings on Apache Spark.

Bookings taken from airline reservation systems (GDS), with their tickets,
services, flight segments and source charge and payment lines, are turned into
validated, sequentially numbered invoices. Every step is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.

Layout:

* ``sources``   typed reads of the booking and master tables, settings, sinks
* ``functions`` column expressions shared by the operators (codes, money, routes)
* ``operators`` the billing steps, each a function of DataFrames to a DataFrame
* ``plans``     jobs that read a folder of tables and run one or more steps
* ``streaming`` the billing queue read as a stream
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
