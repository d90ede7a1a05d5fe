"""Column expressions for URL keys, timestamps, text repair, record parsing, decompression and HTML."""
