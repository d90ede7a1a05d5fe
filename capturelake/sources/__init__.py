"""Readers for stored tables, raw index lines, the crawl catalog, page bodies, WARC files and services."""
