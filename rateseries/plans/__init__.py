"""The jobs and reports, each a function of DataFrames (and a store where it writes)."""
