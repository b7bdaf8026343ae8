"""Readers and writers: Parquet table folders, lake layers, landing CSV, JDBC and topics."""
