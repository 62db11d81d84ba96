"""Data sketches for approximate queries over large tables, with known error bounds."""
