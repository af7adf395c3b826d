"""DataFrame-to-DataFrame building blocks.

Each function takes DataFrames (and parameters) and returns a lazy DataFrame;
only a few bounded scalars (counts, at most twelve order statistics, one offset per
range partition) are ever collected.
"""
