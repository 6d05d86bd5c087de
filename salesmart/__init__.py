"""salesmart: a Spark-native sales analytics warehouse.

Loads the sheets of a consumer-goods sales workbook (transactions, products,
distributors, salespersons, monthly targets and a calendar), cleans them into
staging tables, builds monthly salesperson and distributor KPI marts, answers
business questions on top of them, merges a late-delivery feed, and checks
uniqueness, completeness, accepted values and referential integrity -- all as
DataFrame plans that Spark distributes.
"""

__version__ = "0.1.0"
