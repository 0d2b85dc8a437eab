"""Models trained on catalog and sales data, for pricing and assortment planning."""
