"""Forecasting models stored as DataFrames: fitting, forecasting, backtesting and model search."""
