"""Naive reference implementations of the jobs, using lists of dicts instead of Spark."""

from __future__ import annotations

import csv
import io
import math
import re
import statistics
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import datetime, time, timedelta

import numpy as np

from ridemill.fields import STRICT_NAME_BY_HEADER
from ridemill.functions.text import MISSING_MARKERS

HOUR = timedelta(hours=1)
ALPHAS = np.logspace(-2, 2, 15)


def present(text: str | None) -> str | None:
    return None if text in MISSING_MARKERS else text


def clean_text(text: str | None) -> str | None:
    if present(text) is None or text.isspace():
        return None
    words = "".join(char for char in text if char not in "\"'“”‘’").split()
    return "".join(
        filter(str.isascii, unicodedata.normalize("NFKD", " ".join(words).lower()))
    )


def number(text: str | None) -> float | None:
    if not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text or "", re.A | re.I
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def parse_money(text: str | None, decimal_sep: str = ".") -> float | None:
    return number(
        "".join(c for c in text or "" if c in f"0123456789-{decimal_sep}").replace(
            ",", "."
        )
    )


def decimal_mark(values: Iterable[str | None]) -> str:
    counts = Counter("".join(filter(None, values)))
    return "." if counts["."] >= counts[","] else ","


def boolean(text: str | None) -> bool | None:
    if text in ("true", "yes", "y", "si", "s"):
        return True
    return False if text in ("false", "no", "n") else None


def timestamp(text: str | None) -> datetime | None:
    time_pattern = r"(?:[ Tt](?P<hour>\d\d?):(?P<minute>\d\d?)(?::(?P<second>\d\d?))?)?"
    year = r"(?P<year>\d{4})"
    month = r"(?P<month>\d\d)"
    day = r"(?P<day>\d\d)"
    for date_pattern in (f"{year}-{month}-{day}", f"{month}/{day}/{year}"):
        if match := re.fullmatch(date_pattern + time_pattern, text or "", re.A):
            try:
                return datetime(
                    **{k: int(v) for k, v in match.groupdict(default="0").items()}
                )
            except ValueError:
                return None
    return None


def parse_exact_time(text: str | None) -> time | None:
    ts = timestamp(f"2000-01-01 {text}")
    return ts.time() if ts and text.count(":") == 2 else None


def repair(
    rows: list[dict], clip_cols: Iterable[str], start: str, text: Iterable[str]
) -> list[dict]:
    """Deduplicate, nullify negatives, clip outliers, add time features and impute nulls."""
    unique_rows = {}
    for row in sorted(rows, key=lambda row: row.get("row_id", 0)):
        unique_rows.setdefault(
            tuple(v for k, v in row.items() if k != "row_id"), dict(row)
        )
    rows = list(unique_rows.values())

    def get_non_null_values(name: str) -> list:
        return [row[name] for row in rows if row.get(name) is not None]

    for name in clip_cols:
        if name in ("trip_distance", "fare_amount", "price"):
            for row in rows:
                row[name] = None if (row[name] or 0) < 0 else row[name]
        if len(get_non_null_values(name)) >= 20:
            low, high = np.quantile(get_non_null_values(name), [0.01, 0.99]).tolist()
            for row in rows:
                row[name] = (
                    None if row[name] is None else min(max(row[name], low), high)
                )
    for row in rows:
        start_ts = row[start]
        end_ts = row.get("dropoff_datetime")
        row["ts"] = start_ts and start_ts.replace(minute=0, second=0)
        start_time = row.get("time", start_ts)
        row["hour"] = None if start_time is None else float(start_time.hour)
        row["dow"], row["month"] = start_ts and float(
            start_ts.weekday()
        ), start_ts and float(start_ts.month)
        row["is_we"] = int(row["dow"] in (5, 6))
        if start_ts and end_ts and end_ts >= start_ts:
            row["duration_min"] = (end_ts - start_ts).total_seconds() / 60
    numeric_cols = (*clip_cols, "hour", "dow", "month", "duration_min")
    fill_values = {
        name: statistics.median(get_non_null_values(name) or [None])
        for name in numeric_cols
    }
    fill_values.update(
        dict.fromkeys(text, "unknown"), shared_ride=False, paid_online=False
    )
    return [
        {**row, **{k: v for k, v in fill_values.items() if row.get(k) is None}}
        for row in rows
    ]


def strict_name(header: str) -> str:
    return STRICT_NAME_BY_HEADER.get(header) or "_".join(
        header.strip().lower().split(" ")
    )


def generic_name(header: str) -> str:
    return "_".join(re.findall(r"[^\W_]+", header.lower().replace("%", "pct")))


def parse_csv(content: bytes) -> tuple[str, list[str], list[list[str]]]:
    """Return a file's encoding, header and records, including malformed records."""
    try:
        encoding, text = "utf-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "latin-1", content.decode("latin-1")
    header, *rows = [
        row for row in csv.reader(io.StringIO(text, newline="")) if row
    ] or [[]]
    return encoding, header, rows


def parse_csv_records(
    content: bytes, normalize_name: Callable[[str], str]
) -> list[dict]:
    """Return a file's well-formed records keyed by column name, with missing values as None."""
    _, header, rows = parse_csv(content)
    names = [normalize_name(name) for name in header]
    padded_rows = [
        row + [""] * (len(names) - len(row)) for row in rows if len(row) <= len(names)
    ]
    return [
        {name: present(row[names.index(name)]) for name in names} for row in padded_rows
    ]


def audit_csv(content: bytes) -> tuple:
    """Return the encoding and counts of bytes, columns, and valid, malformed and duplicate rows."""
    encoding, header, rows = parse_csv(content)
    valid_rows = [
        row + [""] * (len(header) - len(row)) for row in rows if len(row) <= len(header)
    ]
    n_duplicates = len(valid_rows) - len(
        {tuple(map(present, row)) for row in valid_rows}
    )
    return (
        encoding,
        len(content),
        len(header),
        len(valid_rows),
        len(rows) - len(valid_rows),
        n_duplicates,
    )


def parse_csv_headers(content: bytes) -> list[tuple]:
    return [
        (
            position,
            header,
            header in STRICT_NAME_BY_HEADER,
            strict_name(header),
            generic_name(header),
        )
        for position, header in enumerate(parse_csv(content)[1], start=1)
    ]


def calendar_features(ts: datetime) -> list[int]:
    return [ts.hour, ts.weekday(), int(ts.weekday() >= 5), ts.month]


def features(hours: list[datetime], trips: list[float | None]) -> np.ndarray:
    """Build the seven-column feature matrix, with NaN where history is insufficient."""
    rows = []
    for index, ts in enumerate(hours):
        lags = [trips[index - lag] if index >= lag else None for lag in (24, 168)]
        window = [
            value
            for value in trips[max(index - 23, 0) : index + 1]
            if value is not None
        ]
        rows.append(
            [
                *calendar_features(ts),
                *lags,
                statistics.fmean(window) if window else None,
            ]
        )
    return np.array(rows, float)


def fit_scaler(x: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    mean = x.mean(axis=0)
    std = np.where(x.min(axis=0) < x.max(axis=0), x.std(axis=0), np.inf)
    return lambda rows: (rows - mean) / std


def ridge(z: np.ndarray, y: np.ndarray, alpha: float) -> np.ndarray:
    """Fit ridge regression by augmented least squares, returning the weights then the intercept."""
    n_features = z.shape[1]
    penalty = alpha**0.5 * np.eye(n_features, n_features + 1)
    design_matrix = np.vstack([np.column_stack([z, np.ones(len(z))]), penalty])
    return np.linalg.lstsq(design_matrix, np.concatenate([y, np.zeros(n_features)]))[0]


def r_squared(real, predicted) -> float:
    real = np.asarray(real, float)
    return 1 - ((real - predicted) ** 2).sum() / ((real - real.mean()) ** 2).sum()


def mean_error(real, predicted) -> float:
    return float(np.abs(np.asarray(real, float) - predicted).mean())


class TunedRidge:
    """A ridge model for one series, with a cross-validated alpha and a direct forecast."""

    def __init__(self, series: dict[datetime, int]):
        hours = sorted(series)
        trips = [series[hour] for hour in hours]
        self.x = features(hours, trips)[168:]
        self.y = np.array(trips[168:], float)
        scale = fit_scaler(self.x)
        z, fold_size = scale(self.x), len(self.y) // 6

        def score_fold(alpha: float, split: int) -> float:
            *weights, intercept = ridge(z[:split], self.y[:split], alpha)
            y_true = self.y[split : split + fold_size]
            y_pred = z[split : split + fold_size] @ weights + intercept
            return r_squared(y_true, y_pred) if y_true.min() < y_true.max() else 0.0

        splits = range(len(self.y) - 5 * fold_size, len(self.y), fold_size)
        self.scores = [
            float(np.mean([score_fold(a, split) for split in splits])) for a in ALPHAS
        ]
        self.alpha = next(
            a for a, s in zip(ALPHAS, self.scores) if s >= max(self.scores) - 1e-9
        )
        self.terms = ridge(z, self.y, self.alpha)
        self.fitted = z @ self.terms[:-1] + self.terms[-1]

        future_hours = [hours[-1] + step * HOUR for step in range(1, 169)]
        x_future = features(hours + future_hours, trips + [None] * 168)[-168:]
        x_future = np.where(np.isnan(x_future), np.median(self.x, axis=0), x_future)
        predictions = np.maximum(scale(x_future) @ self.terms[:-1] + self.terms[-1], 0)
        self.forecast = dict(zip(future_hours, predictions.tolist()))


def forecast_recursively(
    series: dict[datetime, int], predict: Callable
) -> dict[datetime, float]:
    """Forecast the next week, feeding each prediction back in as history."""
    values = [series[hour] for hour in sorted(series)]
    forecast = {}
    for step in range(1, 169):
        ts = max(series) + step * HOUR
        fallback = statistics.fmean(values[-24:])
        lags = [values[-lag] if len(values) >= lag else fallback for lag in (24, 168)]
        row = [*calendar_features(ts), *lags, statistics.fmean(values[-23:])]
        values.append(max(0.0, float(predict(np.array([row], float))[0])))
        forecast[ts] = values[-1]
    return forecast
