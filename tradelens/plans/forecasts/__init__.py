"""Forecasting models that train on data before a cutoff and predict the period after it."""
