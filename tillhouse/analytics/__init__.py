"""Analyses of sales, households, categories, demographics, promotions and marketing.

Each analysis takes model tables as DataFrames and returns a DataFrame with monetary values at full
precision. The `queries` module runs them against a data directory.
"""
