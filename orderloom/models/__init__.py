"""Predictive models trained on order and catalog data with Spark ML and DataFrames."""
