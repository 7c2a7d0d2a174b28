"""Readers and decoders: Parquet tables, drop folders, dBASE statements and ZIP archives."""
