"""Audit trails and point-in-time views of facts, built on the SCD Type 2 histories."""
