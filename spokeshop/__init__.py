"""spokeshop: repair-shop analytics on Spark.

Reports, job costing, integrity checks, rule-checked loading and bulk changes for a
bicycle repair shop's tables, written as DataFrame jobs that Catalyst plans and Spark
runs at any scale.
"""

__version__ = "0.1.0"
