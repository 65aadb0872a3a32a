"""The analyses, as functions of DataFrames and as jobs over a folder of tables."""
