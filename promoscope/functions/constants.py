"""Fixed values of the retail promotion data model."""

# Category that collects coupons and miscellaneous items; lift keeps it but
# flags it, because its spend is not a real product category.
CATCHALL_CATEGORY = "COUPON/MISC ITEMS"

# Commodity text that marks a product with an unknown category.
UNKNOWN_COMMODITY = "UNKNOWN"

# Values given to households that buy but have no demographic row.
PLACEHOLDER_MARITAL_STATUS = "U"
PLACEHOLDER_ATTRIBUTE = "Unknown"

# Shopping-day calendar: day 1 is the anchor date; 719 days cover the data.
CALENDAR_ANCHOR = "2020-01-01"
CALENDAR_DAYS = 719

# Promotion code meaning "no display" or "no mailer".
NO_PROMOTION_CODE = "0"

# A household-category pair needs this many shopping days in both periods
# before its lift is considered reliable.
MIN_LIFT_DAYS = 5
