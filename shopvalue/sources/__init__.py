"""Reading the shop tables and writing results.

Fixed-schema readers (files or bucketed catalog copies), the exchange-rate pick
from stored documents, the results table and CSV export, versioned publishing
that replaces contents without deleting, and the parallel JDBC reader.
"""
