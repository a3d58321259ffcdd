"""Batch operators over event DataFrames.  Most also run unchanged on streaming DataFrames."""
