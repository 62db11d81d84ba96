"""Warehouse tables: staging, dimension histories, facts, the fraud report and load metadata."""
