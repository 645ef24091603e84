"""Previews of the row-level datasets underlying the batch job reports."""
