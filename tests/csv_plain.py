"""A plain-Python reading of CSV lines, written from the format rules, for tests.

Comma delimiter; a cell that starts with a double quote is quoted until the
next unescaped double quote; inside quotes a backslash escapes a quote.
"""

from __future__ import annotations

import re

FIELDS = [
    ("_c0", "string"), ("Id", "bigint"), ("Student_Age", "int"), ("Gender", "string"),
    ("High_School_Type", "string"), ("Scholarship", "string"), ("Additional_Work", "string"),
    ("Sports_activity", "string"), ("Transportation", "string"), ("Weekly_Study_Hours", "double"),
    ("Attendance", "string"), ("Reading", "string"), ("Notes", "string"),
    ("Listening_in_Class", "string"), ("Project_work", "string"), ("Grade", "string"),
]

_INT = re.compile(r"[+-]?[0-9]+")
_NUM = re.compile(r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *")
_RANGE = {"bigint": (-(2**63), 2**63 - 1), "int": (-(2**31), 2**31 - 1)}


def cells(line: str) -> list[str]:
    out, cur, i, in_q, at_start = [], [], 0, False, True
    while i < len(line):
        ch = line[i]
        if in_q:
            if ch == "\\" and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('"')
                i += 2
                continue
            if ch == '"':
                in_q = False
            else:
                cur.append(ch)
            i += 1
            continue
        if ch == ",":
            out.append("".join(cur))
            cur, at_start = [], True
        elif ch == '"' and at_start:
            in_q, at_start = True, False
        else:
            cur.append(ch)
            at_start = False
        i += 1
    out.append("".join(cur))
    return out


def is_data_line(line_no: int, line: str) -> bool:
    return line_no != 1 and line.strip(" ") != ""


def raw_row(line: str) -> list[str | None]:
    c = cells(line)[: len(FIELDS)]
    c += [""] * (len(FIELDS) - len(c))
    return [v if v != "" else None for v in c]


def typed(value: str | None, kind: str):
    if value is None:
        return None
    if kind in _RANGE:
        if not _INT.fullmatch(value):
            return None
        n = int(value)
        lo, hi = _RANGE[kind]
        return n if lo <= n <= hi else None
    if kind == "double":
        return float(value.strip(" ")) if _NUM.fullmatch(value) else None
    return value


def typed_row(line: str) -> list:
    return [typed(v, k) for v, (_, k) in zip(raw_row(line), FIELDS)]


def malformed_reason(line: str) -> str | None:
    if len(cells(line)) != len(FIELDS):
        return "cells"
    raw = raw_row(line)
    names = [n for n, _ in FIELDS]
    for name in ("Id", "Student_Age", "Weekly_Study_Hours"):
        i = names.index(name)
        if raw[i] is not None and typed(raw[i], FIELDS[i][1]) is None:
            return name
    return None
