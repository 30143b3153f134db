"""DataFrame transforms: cleansing, star schema, exposure, lift, reports, checks.

Each operator is a function from DataFrames to a DataFrame; none reads or
writes storage, so they compose into one plan that Catalyst optimises whole.
"""
