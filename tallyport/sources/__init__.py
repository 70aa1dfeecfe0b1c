"""Readers for stored tables, workbook files, classification pages and the seller's database."""
