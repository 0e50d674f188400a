"""A plain-Python decoder for payloads that are strict JSON, following the
declared event schema's rules, to check the Spark decode against."""

from __future__ import annotations

import json

TEXT_FIELDS = ["eventId", "eventOffset", "eventPublisher", "eventTime"]
INT32 = (-(2**31), 2**31 - 1)


def as_text(v):
    """A JSON value read into a text field: strings as they are, anything
    else as its compact JSON text."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def as_int32(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if INT32[0] <= v <= INT32[1] else None


def device(d):
    if d is None:
        return None
    return (as_text(d.get("deviceId")), as_text(d.get("name")), as_int32(d.get("age")))


def decode(text: str):
    """Expected (eventId, eventOffset, eventPublisher, eventTime, devices) for
    a strict-JSON payload, or None when Python cannot say (not an object, or
    element shapes the rules leave to the parser)."""
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    data = obj.get("data")
    devices = None
    if isinstance(data, dict):
        raw = data.get("devices")
        if isinstance(raw, list):
            if any(x is not None and not isinstance(x, dict) for x in raw):
                return None
            devices = [device(x) for x in raw]
    elif data is not None:
        return None
    return tuple(as_text(obj.get(f)) for f in TEXT_FIELDS) + (devices,)


def fault(raw: bytes | None):
    """Expected fault reason, or ``"?"`` when the payload is not strict JSON
    (the permissive parser may still accept it) and Python cannot say."""
    if raw is None:
        return "tombstone"
    if len(raw) == 0:
        return "empty"
    try:
        obj = json.loads(raw.decode("utf-8", "replace"))
    except ValueError:
        return "?"
    if not isinstance(obj, dict):
        return "unparsable"
    data = obj.get("data")
    if data is None:
        return None
    if not isinstance(data, dict):
        return "type"
    devices = data.get("devices")
    if devices is None:
        return None
    if not isinstance(devices, list):
        return "type"
    for d in devices:
        if d is None:
            continue
        if not isinstance(d, dict):
            return "type"
        age = d.get("age")
        if age is not None and as_int32(age) is None:
            return "type"
    return None
