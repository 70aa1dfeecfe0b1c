"""Tallyport audits customs import declarations against the seller's invoices using Spark."""

__version__ = "0.1.0"
