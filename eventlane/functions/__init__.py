"""Column functions: codec, ids, event-time text and wire-format checks."""
from eventlane.functions.codec import (
    decode,
    decode_flagged,
    device,
    encode_json,
    envelope,
    event_line,
    is_json_object,
    payload_text,
    utf8_text,
)
from eventlane.functions.ids import event_id, pick, seeded_hash, sequence_offset
from eventlane.functions.times import event_time_text, parse_event_time

__all__ = [
    "decode",
    "decode_flagged",
    "device",
    "encode_json",
    "envelope",
    "event_id",
    "event_line",
    "event_time_text",
    "is_json_object",
    "parse_event_time",
    "payload_text",
    "pick",
    "seeded_hash",
    "sequence_offset",
    "utf8_text",
]
