"""Supplementary audit reports: financial impact, root causes and issues the audit does not cover."""
