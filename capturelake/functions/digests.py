"""Content digests in the format used by capture indexes."""

from capturelake.functions.expression import sql_expression

# The base-32 digits produced by ``conv``, and the standard RFC 4648 alphabet they map to.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


@sql_expression
def is_known_digest(digest: str) -> str:
    """Check that a digest is present. Indexes represent a missing digest as null, an empty string or ``-``."""
    return f"{digest} IS NOT NULL AND {digest} NOT IN ('', '-')"


@sql_expression
def sha1_to_base32(sha1_hex: str) -> str:
    """Convert a hexadecimal SHA-1 digest to Base32, 40 bits at a time."""
    groups = ", ".join(
        f"lpad(conv(substr({sha1_hex}, {start}, 10), 16, 32), 8, '0')"
        for start in (1, 11, 21, 31)
    )
    return f"translate(concat({groups}), '{_CONV_DIGITS}', '{_BASE32_DIGITS}')"
