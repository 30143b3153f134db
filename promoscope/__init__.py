"""Retail promotion analytics on Spark.

Raw retail feeds (sales lines, products, households, campaigns, coupons and
store promotions) are landed as text, cleaned into typed tables, published as
a star schema and measured: campaign exposure, spend lift per household and
category, coupon redemptions and weekly store promotions, with data-quality
checks that report as tables.
"""

__version__ = "0.1.0"
