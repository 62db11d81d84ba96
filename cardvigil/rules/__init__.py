"""The four fraud detection rules and the fraud report built from them.

``facts`` are rows of the transaction fact table. Enriched facts, also named ``uses``, are facts
joined to their card's owners, with one row per transaction and owner.
"""
