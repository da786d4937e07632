"""Column expressions: JSON value rules, time parsing, object names and tiers.

All of them are built from Spark's own functions so they run inside
whole-stage code generation with no Python in the data path.
"""
