"""Load source rows into facts and versioned dimensions, and quarantine invalid rows.

Each module has pure DataFrame transformations and one function that writes their results.
The write functions are idempotent per ``load_id``: rerunning one with the same id completes
any missing writes without creating duplicates.
"""
