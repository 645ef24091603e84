"""Spatial and temporal reports on geotagged tweets."""
