"""Reference implementations of the queries as plain Python loops over rows. They share no code with the library.

Each function named after a query takes a data directory and yields that query's expected rows.
"""
