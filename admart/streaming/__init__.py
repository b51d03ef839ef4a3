"""Structured Streaming jobs that keep the mart, daily totals, campaign report and data tests current."""
