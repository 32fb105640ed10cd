"""Column expressions used across the package; all run inside the JVM."""

from linkgraph.functions.ids import parse_integer_text, strict_long
from linkgraph.functions.keys import email_key, phone_key

__all__ = [
    "email_key",
    "parse_integer_text",
    "phone_key",
    "strict_long",
]
