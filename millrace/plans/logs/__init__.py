"""Streaming and batch monitoring of block store logs."""
