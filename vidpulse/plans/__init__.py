"""Jobs and queries: each takes a session and the folder of raw tables.

Every query here is also usable on DataFrames through the lower-level
functions it is built from, so callers can point them at other sources.
"""
