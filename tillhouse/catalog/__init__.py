"""Catalog snapshot processing: color-to-product mapping, change history and exports."""
