"""Batch jobs. Each writes to a store, so it can be interrupted at any point and safely rerun."""
