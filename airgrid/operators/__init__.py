"""Operators over DataFrames: cleaning, series, quantiles, analyses, measures."""
