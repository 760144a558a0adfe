"""A plain-Python reading of the delivery format, used to check the Spark parser."""

from __future__ import annotations

import datetime as dt
import re

INT_RE = re.compile(r"-?[0-9]+")
TS_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")
TRUE = {"true", "t", "1", "yes", "y"}
FALSE = {"false", "f", "0", "no", "n"}


def records(body: str) -> list[str]:
    """Split at line breaks outside quotes; CRLF is one break; drop empty records."""
    out, cur, inq = [], [], False
    for ch in body:
        if ch == '"':
            inq = not inq
        if ch == "\n" and not inq:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    out = [r[:-1] if r.endswith("\r") else r for r in out]
    return [r for r in out if r != ""]


def fields(rec: str, sep: str) -> list[str | None]:
    out, cur, inq = [], [], False
    for ch in rec:
        if ch == '"':
            inq = not inq
        if ch == sep and not inq:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    res = []
    for f in out:
        if f.startswith('"') and f.endswith('"') and len(f) >= 2:
            f = f[1:-1].replace('""', '"')
        res.append(f if f != "" else None)
    return res


def is_int(v: str) -> bool:
    return bool(INT_RE.fullmatch(v)) and -(2**63) <= int(v) < 2**63


def ts(v: str):
    if not TS_RE.fullmatch(v):
        return None
    base, _, frac = v.partition(".")
    try:
        t = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return t.replace(microsecond=int((frac + "000000")[:6])) if frac else t


def cut(v: str, n: int) -> str:
    b = v.encode("utf-8")
    if len(b) <= n:
        return v
    return b[:n].decode("utf-8", errors="ignore")


# (name, kind, required, max_bytes, overflow)
SPECS = {
    "users": ([("id", "int", True, None, None), ("chat_name", "text", False, 200, "cut"),
               ("registration_dt", "ts", False, None, None), ("country", "text", False, 200, "cut"),
               ("age", "nonneg", False, None, None)], ",", True),
    "groups": ([("id", "int", True, None, None), ("admin_id", "int", False, None, None),
                ("group_name", "text", False, 100, "cut"), ("registration_dt", "ts", False, None, None),
                ("is_private", "bool", False, None, None)], ",", True),
    "dialogs": ([("message_id", "int", True, None, None), ("message_ts", "ts", False, None, None),
                 ("message_from", "int", False, None, None), ("message_to", "int", False, None, None),
                 ("message", "text", False, 1000, "cut"), ("message_group", "int", False, None, None)], ",", True),
    "group_log": ([("group_id", "int", False, None, None), ("user_id", "int", False, None, None),
                   ("user_id_from", "int", False, None, None), ("event", "text", False, 20, "cut"),
                   ("event_datetime", "ts", False, None, None)], ",", True),
    "members": ([("id", "int", True, None, None), ("age", "int", False, None, None),
                 ("gender", "text", False, 8, "reject"), ("email", "text", False, 256, "reject")], ";", False),
}


def parse(target: str, body: str):
    """(good rows, rejected raw records) of one delivered file."""
    spec, sep, header = SPECS[target]
    recs = records(body)
    if header:
        recs = recs[1:]
    good, bad = [], []
    for r in recs:
        fs = fields(r, sep)
        row, ok = [], len(fs) == len(spec)
        if ok:
            for (name, kind, req, width, over), v in zip(spec, fs):
                if v is None:
                    if req:
                        ok = False
                    row.append(None)
                    continue
                if kind in ("int", "nonneg"):
                    if not is_int(v) or (kind == "nonneg" and int(v) < 0):
                        ok = False
                        break
                    row.append(int(v))
                elif kind == "ts":
                    t = ts(v)
                    if t is None:
                        ok = False
                        break
                    row.append(t)
                elif kind == "bool":
                    if v.lower() in TRUE:
                        row.append(True)
                    elif v.lower() in FALSE:
                        row.append(False)
                    else:
                        ok = False
                        break
                else:
                    if width is not None and len(v.encode("utf-8")) > width:
                        if over == "reject":
                            ok = False
                            break
                        v = cut(v, width)
                    row.append(v)
        if ok:
            good.append(tuple(row))
        else:
            bad.append(r)
    return good, bad
