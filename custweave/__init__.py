"""Build, maintain and validate an enriched customer table from site visits, transactions and web profiles."""

__version__ = "0.1.0"
