"""Forecasting and other machine learning models.

Predictive models train only on data before a cutoff and return the later actuals alongside their
predictions, so every run is also a holdout evaluation.
"""
