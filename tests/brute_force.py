"""Naive, non-vectorised reference implementations of the indicators and of price file validation and parsing."""

import csv
import io
import math
import re
import statistics
from datetime import datetime

import pandas as pd

from barcast.columns import BAR_VALUE_COLUMNS

NAN = math.nan
PRICE_HEADERS = ["Open", "High", "Low", "Close", "Volume"]


def _safe_divide(numerator, denominator):
    return numerator / denominator if denominator else NAN


def _forward_fill(values):
    result = []
    for value in values:
        result.append(result[-1] if result and math.isnan(value) else value)
    return result


def _pct_change(values, periods):
    filled = _forward_fill(values)
    return [
        _safe_divide(value, filled[i - periods]) - 1 if i >= periods else NAN
        for i, value in enumerate(filled)
    ]


def _rolling_apply(values, window_size, func):
    windows = (values[max(i + 1 - window_size, 0) : i + 1] for i in range(len(values)))
    return [
        (
            func(window)
            if len(window) == window_size and not math.isnan(sum(window))
            else NAN
        )
        for window in windows
    ]


def _sample_stddev(window):
    mean = statistics.fmean(window) if min(window) < max(window) else window[0]
    return math.dist(window, [mean] * len(window)) / math.sqrt(len(window) - 1)


def _ema(values, span):
    alpha = 2 / (span + 1)
    ema = NAN
    gap = 0
    result = []
    for value in values:
        if math.isnan(value):
            gap += 1
        else:
            old_weight, gap = (1 - alpha) ** (gap + 1), 0
            ema = (
                value
                if math.isnan(ema)
                else (old_weight * ema + alpha * value) / (old_weight + alpha)
            )
        result.append(ema)
    return result


def _parse_csv_records(text):
    """Return the non-empty CSV records, or None if an unclosed quote consumes the appended sentinel line."""
    *records, last_record = [
        record
        for record in csv.reader(io.StringIO(text + "\nEND", newline="\n"))
        if record
    ]
    return records if last_record == ["END"] else None


def validate_file(path, content):
    """Validate a price file and return its status, missing columns and records."""
    if "/" in path or path.startswith(".") or not path.endswith(".txt"):
        return "ignored", [], []
    if not content:
        return "empty", [], []
    try:
        records = _parse_csv_records(content.decode("utf-8-sig"))
    except UnicodeDecodeError:
        return "bad", [], []
    if records == []:
        return "unreadable", [], []
    if records is None or max(map(len, records)) > len(records[0]):
        return "bad", [], []
    if len(records) == 1:
        return "blank", [], []
    missing_columns = sorted({"Date", *PRICE_HEADERS} - set(records[0]))
    return (
        ("invalid", missing_columns, [])
        if missing_columns
        else ("accepted", [], records)
    )


def _parse_or_none(text, pattern, convert):
    try:
        return (
            convert(text.strip(" "))
            if text and re.fullmatch(pattern, text.strip(" "))
            else None
        )
    except ValueError:
        return None


def parse_data_rows(files):
    """Parse the data rows of accepted files into typed columns, with the raw fields keyed by header in ``cells``."""
    rows = []
    for path, content in files.items():
        header, *records = validate_file(path, content)[2] or [[]]
        for cells in (dict(zip(header, record)) for record in records):
            bar_time = _parse_or_none(
                cells.get("Date"),
                r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?",
                datetime.fromisoformat,
            )
            ohlcv = [
                _parse_or_none(cells.get(name), r"[-+.\deE]+", float)
                for name in PRICE_HEADERS
            ]
            ohlcv = [
                value if value is not None and math.isfinite(value) else NAN
                for value in ohlcv
            ]
            open_int = _parse_or_none(cells.get("OpenInt"), r"[-+]?\d{1,18}", int)
            rows.append(
                (path, path.split(".")[0].upper(), bar_time, *ohlcv, open_int, cells)
            )
    return pd.DataFrame(
        rows, columns=["file_path", "ticker", "bar_time", *BAR_VALUE_COLUMNS, "cells"]
    )
