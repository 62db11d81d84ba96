"""A card-transaction warehouse with fraud detection, built on Spark."""

__version__ = "0.1.0"
