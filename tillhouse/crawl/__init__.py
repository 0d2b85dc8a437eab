"""Build flat catalog snapshots from a crawl's landed feed pages and product pages."""
