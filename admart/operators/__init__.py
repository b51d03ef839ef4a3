"""Lazy DataFrame operators: conforming, aggregation, trends, checks and dashboard queries."""
