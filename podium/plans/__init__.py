"""End-to-end jobs over a folder of input tables, lake layers and topics.

Each public job function takes the session and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns its result DataFrame.
"""
