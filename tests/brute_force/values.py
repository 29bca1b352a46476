"""Standard-library scalar parsers and row helpers for the reference implementations."""

import math
import re
import unicodedata
from collections import defaultdict
from datetime import datetime
from fractions import Fraction
from pathlib import Path

import pyarrow.parquet as pq

from tendermill.functions.text import NA_VALUES

# Exclude the four ASCII separators that Python treats as whitespace but Unicode does not.
WHITESPACE_CHARS = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
)
DATE_FORMATS = (
    "%d-%m-%Y",
    "%d-%m-%Y %H:%M",
    "%d-%m-%Y %H:%M:%S",
    "%d-%m-%Y %I:%M %p",
    "%d-%m-%Y %I:%M:%S %p",
    "%Y-%m-%d",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S",
)


def table(data_dir, name):
    arrow_table = pq.read_table(Path(data_dir, f"{name}.parquet"))
    return sorted(
        arrow_table.to_pylist(), key=lambda row: row[arrow_table.column_names[0]]
    )


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def firsts(rows, key, existing_keys=()):
    seen, unique_rows = set(existing_keys), []
    for row in rows:
        if key(row) not in seen:
            seen.add(key(row))
            unique_rows.append(row)
    return unique_rows


def select_columns(row, *names):
    return {name: row[name] for name in names}


def clean(text):
    if text is None:
        return None
    normalized = re.sub("[ \t]+", " ", unicodedata.normalize("NFKC", text))
    line = normalized.strip(WHITESPACE_CHARS).partition("\n")[0].strip(WHITESPACE_CHARS)
    return None if line in ("", "N/A", "NA", "na", "null", "None") else line


def unmarked(text):
    return None if text in NA_VALUES else text


def number(text):
    if (
        not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
        or abs(float(text)) > 1e16
    ):
        return None
    value = Fraction(text) if float(text) else Fraction(0)
    return value if abs(value) < 10**15 else None


def round_half_up(value, scale=2):
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return Fraction(unscaled if value >= 0 else -unscaled, 10**scale)


def amount(text):
    stripped = "".join(
        char for char in text or "" if char not in "₹$£€`," + WHITESPACE_CHARS
    )
    value = number(stripped.replace("Rs.", "").replace("INR", ""))
    return None if value is None else round_half_up(value)


def count(text):
    value = number((text or "").replace(",", "").strip(WHITESPACE_CHARS))
    return None if value is None else math.trunc(value)


def moment(text):
    normalized = re.sub(
        f"[{WHITESPACE_CHARS}]+", " ", (text or "").strip(WHITESPACE_CHARS)
    )
    if re.match(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", normalized, re.ASCII):
        normalized = normalized[:19]
    if not re.fullmatch(
        r"\d+-\d+-\d+([ T][\d:]+( [AaPp][Mm])?)?", normalized, re.ASCII
    ):
        return None
    for date_format in DATE_FORMATS:
        try:
            return datetime.strptime(normalized, date_format)
        except ValueError:
            continue
    return None


def fraction_to_float(value):
    return float(value) if isinstance(value, Fraction) else value


def convert_fractions_to_floats(rows):
    return [
        {name: fraction_to_float(value) for name, value in row.items()} for row in rows
    ]
