"""Plain-Python statements of the notification rules, for testing."""

import json

FIVE = ["taskId", "fileName", "skipHeader", "hdfsLocation", "skipProcessing"]
FOUR = ["taskId", "fileName", "skipHeader", "hdfsLocation"]


def _reject_constant(s):
    raise ValueError(s)


def decode(payload, legacy=False):
    """Return the decoded tuple, or None when rejected."""
    fields = FOUR if legacy else FIVE
    if payload is None or payload.strip() == "":
        return None
    try:
        obj = json.loads(payload, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(obj, dict) or any(k not in fields for k in obj):
        return None
    out = []
    for f in fields:
        v = obj.get(f)
        if f in ("skipHeader", "skipProcessing"):
            if v is True or v == "true":
                out.append(True)
            elif v is None or v is False or v == "false":
                out.append(False)
            else:
                return None
        elif legacy and f == "taskId":
            if v is None:
                out.append(0)
            elif isinstance(v, bool):
                return None
            elif isinstance(v, int) and -2**63 <= v < 2**63:
                out.append(v)
            elif isinstance(v, str) and v.lstrip("-").isdigit() and v.count("-") <= 1 \
                    and (v[0] == "-" or v[0].isdigit()) and v.isascii() and -2**63 <= int(v) < 2**63:
                out.append(int(v))
            else:
                return None
        else:
            if isinstance(v, (dict, list)):
                return None
            if v is None:
                out.append(None)
            elif isinstance(v, bool):
                out.append("true" if v else "false")
            elif isinstance(v, (int, float)):
                out.append(str(v))
            else:
                out.append(v)
    return tuple(out)


def java_hash(s):
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h
