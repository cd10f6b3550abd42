"""The batch jobs that build the customer table, and the pipeline that orchestrates them.

warehouse visits    -> site counts   --+
raw transactions    -> amount totals --+-> enriched customers
service responses   -> profiles      --+
"""
