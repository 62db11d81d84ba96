"""Models trained on transactions and fraud verdicts: scoring, segmentation, forecasting and rule mining."""
