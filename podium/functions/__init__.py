"""Column expressions: text cleaning, numeric reading and message encoding."""

from podium.functions.messages import composite_key, decode_payload, encode_json, key_as_id
from podium.functions.numeric import read_number, reads_as_number
from podium.functions.text import clean_text

__all__ = [
    "clean_text",
    "composite_key",
    "decode_payload",
    "encode_json",
    "key_as_id",
    "read_number",
    "reads_as_number",
]
