"""Exact analyses of traffic, audiences, user journeys and data quality."""
