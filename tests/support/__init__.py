"""Test helpers: row builders, synthetic archives and brute-force reference implementations of the queries."""
