"""Prediction, recommendation and segmentation models trained on enrollment data."""
