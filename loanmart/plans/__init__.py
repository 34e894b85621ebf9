"""Composed jobs: the named entry points that read raw tables from a folder and
return result DataFrames, and the daily build that publishes the marts."""
