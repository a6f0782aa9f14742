"""A sales and customer warehouse on Apache Spark.

Dirty JSON feeds land in a raw layer, are cleaned and merged into silver, and are promoted to a
gold star schema that serves reports, dashboards and models.
"""

__version__ = "0.1.0"
