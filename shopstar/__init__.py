"""shopstar: a Spark-native ETL and reporting engine for shop orders.

It loads customers, products, orders and payments (typed tables or raw CSV
feeds), checks their keys and quality, cleans them, builds a star schema and
answers business questions about revenue, returns, payments, cohorts,
retention and customer segments - all as DataFrame plans that Spark
distributes.
"""

__version__ = "0.1.0"
