"""Tests on small inputs, with expected results computed by hand from each query's specification."""
