"""Prediction, segmentation and forecasting models trained on the raw tables."""
