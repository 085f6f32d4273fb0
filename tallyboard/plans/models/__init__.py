"""Prediction and scoring models trained on the tables."""
