"""Straightforward single-process versions of the drop-file jobs, for comparison.

They read the same Parquet tables with pandas and use Python's csv module, so
they share no code with the Spark implementation.
"""

from __future__ import annotations

import csv
import io
import math
import re

import pandas as pd

BRONZE = ["show_id", "type", "title", "director", "cast", "country", "date_added", "release_year", "rating",
          "duration", "listed_in", "description"]
TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
          "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def read(base: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{base}/{name}.parquet")


def parse(content: str) -> list[list[str]]:
    text = content[1:] if content.startswith("﻿") else content
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r]


def files(base: str) -> list[dict]:
    out = []
    for row in read(base, "title_drops").itertuples():
        recs = parse(row.content)
        header = recs[0] if recs else []
        data = recs[1:]
        bad = [i + 1 for i, r in enumerate(data) if len(r) != len(header)]
        out.append(dict(file_id=row.file_id, path=row.path, exported_at=row.exported_at, received_at=row.received_at,
                        content=row.content, header=header, data=data, bad=bad))
    return out


def scan(base: str) -> list[tuple]:
    rows = []
    for f in files(base):
        if f["bad"]:
            continue
        pos = {name: i for i, name in enumerate(f["header"])}
        for n, rec in enumerate(f["data"], start=1):
            rows.append((f["file_id"], n, *[rec[pos[c]] if c in pos else None for c in BRONZE]))
    return rows


def nulls(rows: list[tuple]) -> list[tuple]:
    return [r[:2] + tuple(None if v in TOKENS else v for v in r[2:]) for r in rows]


def as_bigint(v):
    if v is None or not re.fullmatch(r"\s*[+-]?\d+\s*", v):
        return None
    x = int(v.strip())
    return x if -(2 ** 63) <= x < 2 ** 63 else None


def infer(rows: list[tuple]) -> list[tuple]:
    out = []
    for i, c in enumerate(BRONZE):
        vals = [r[2 + i] for r in rows if r[2 + i] is not None]
        kind = "string"
        if vals and all(as_bigint(v) is not None for v in vals):
            kind = "bigint"
        elif vals and all(re.fullmatch(r"(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)\s*", v) for v in vals):
            kind = "double"
        elif vals and all(re.fullmatch(r"(?i)(true|false)", v) for v in vals):
            kind = "boolean"
        out.append((i + 1, c, kind))
    return out


def percent(part: int, total: int):
    if total == 0:
        return None
    return ((part * 20000 + total) // (2 * total)) / 100


def is_nan(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))
