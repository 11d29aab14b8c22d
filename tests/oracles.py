"""Brute-force implementations of the documented behaviour, written independently of the library.

They follow the documented behaviour directly in plain Python and NumPy, row
by row, and are only fit for small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import numpy as np

LISTING_FIELDS = [
    ("id", "STRING"), ("date", "DATE"), ("price", "INT"), ("bedrooms", "INT"), ("bathrooms", "DOUBLE"),
    ("sqft_living", "INT"), ("sqft_lot", "INT"), ("floors", "DOUBLE"), ("waterfront", "INT"), ("view", "INT"),
    ("condition", "INT"), ("grade", "INT"), ("sqft_above", "INT"), ("sqft_basement", "INT"), ("yr_built", "INT"),
    ("yr_renovated", "INT"), ("zipcode", "INT"), ("lat", "DOUBLE"), ("long", "DOUBLE"), ("sqft_living15", "INT"),
    ("sqft_lot15", "INT"),
]
NUMERIC = ["bedrooms", "bathrooms", "sqft_living", "floors"]
JSON_WS = " \t\n\r"


class IntLit(str):
    """A JSON integer, kept as written."""


class FloatLit(str):
    """A JSON number with a fraction or exponent, kept as written."""


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def parse_object(raw: bytes | None):
    """The JSON object in the payload, or None when it is not exactly one object."""
    if raw is None:
        return None
    text = raw.decode("utf-8", errors="replace")
    try:
        value = json.loads(text, parse_int=IntLit, parse_float=FloatLit, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, dict):
        return None
    return value


def _decode_value(v, type_name):
    if v is None:
        return None
    if type_name == "INT":
        if isinstance(v, IntLit) and -(2**31) <= int(v) < 2**31:
            return int(v)
        return None
    if type_name == "DOUBLE":
        return float(v) if isinstance(v, (IntLit, FloatLit)) else None
    if type_name == "STRING":
        if isinstance(v, (IntLit, FloatLit)):
            return str.__str__(v)
        return v if isinstance(v, str) else None
    if type_name == "DATE":
        if isinstance(v, str) and not isinstance(v, (IntLit, FloatLit)) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            try:
                return dt.date.fromisoformat(v)
            except ValueError:
                return None
        return None
    raise ValueError(type_name)


def decode(raw: bytes | None) -> dict:
    obj = parse_object(raw)
    if obj is None:
        return {n: None for n, _ in LISTING_FIELDS}
    return {n: _decode_value(obj.get(n), t) for n, t in LISTING_FIELDS}


def reject_reason(raw: bytes | None) -> str | None:
    if raw is None:
        return "empty"
    text = raw.decode("utf-8", errors="replace")
    if text.strip(JSON_WS) == "":
        return "empty"
    if parse_object(raw) is None:
        return "not_json_object"
    rec = decode(raw)
    if any(rec[c] is None for c in NUMERIC):
        return "missing_feature"
    return None


def _as_json_text(v) -> str:
    if isinstance(v, (IntLit, FloatLit)):
        return str.__str__(v)
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def decode_failures(raw: bytes | None) -> list[tuple[str, str]]:
    obj = parse_object(raw)
    if obj is None:
        return []
    rec = decode(raw)
    out = []
    for name, _ in LISTING_FIELDS:
        if name in obj and obj[name] is not None and rec[name] is None:
            out.append((name, _as_json_text(obj[name])))
    return out


# ---------------------------------------------------------------- CSV export lines

EXPORT_TYPES = {**dict(LISTING_FIELDS), "price": "DOUBLE"}
_INT = re.compile(r"[+-]?[0-9]+")
_NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def unquote(cell: str) -> str:
    if len(cell) >= 2 and cell.startswith('"') and cell.endswith('"'):
        return cell[1:-1]
    return cell


def parse_cell(cell: str, type_name: str):
    """(ok, value)"""
    if cell == "":
        return True, None
    if type_name == "STRING":
        return True, cell
    if type_name == "DATE":
        if re.fullmatch(r"[0-9]{8}T000000", cell):
            try:
                return True, dt.date(int(cell[:4]), int(cell[4:6]), int(cell[6:8]))
            except ValueError:
                return False, None
        return False, None
    if type_name == "INT":
        if _INT.fullmatch(cell) and -(2**31) <= int(cell) < 2**31:
            return True, int(cell)
        return False, None
    if type_name == "DOUBLE":
        if _NUM.fullmatch(cell):
            return True, float(cell)
        return False, None
    raise ValueError(type_name)


def classify_export_lines(rows: list[tuple[str, int, str]]) -> list[dict]:
    """rows: (file_name, line_no, line). One dict per line with kind and typed values."""
    headers = {}
    for f, n, line in rows:
        if n == 0:
            headers[f] = line[:-1] if line.endswith("\r") else line
    out = []
    for f, n, line in rows:
        text = line[:-1] if line.endswith("\r") else line
        header = headers.get(f)
        rec = {"file_name": f, "line_no": n}
        if text == "":
            rec["kind"] = "blank"
        elif text == header:
            rec["kind"] = "header"
        else:
            cells = [unquote(c) for c in text.split(",")]
            names = [unquote(c) for c in header.split(",")] if header is not None else []
            ok = len(cells) == len(LISTING_FIELDS)
            values = {}
            for name, _ in LISTING_FIELDS:
                cell = cells[names.index(name)] if name in names and names.index(name) < len(cells) else None
                good, value = parse_cell(cell, EXPORT_TYPES[name]) if cell is not None else (True, None)
                ok = ok and good
                values[name] = value
            rec["kind"] = "valid" if ok else "invalid"
            if ok:
                rec.update(values)
        out.append(rec)
    return out


def infer_csv_types(rows: list[tuple[str, int, str]]) -> list[tuple[int, str, str]]:
    """(position, column_name, inferred_type) over all export files, per the inference rules."""
    by_file: dict[str, list[tuple[int, str]]] = {}
    for f, n, line in rows:
        by_file.setdefault(f, []).append((n, line[:-1] if line.endswith("\r") else line))
    first = sorted(by_file)[0]
    header_line = dict(by_file[first])[0]
    names = [unquote(c) for c in header_line.split(",")]
    cells_by_col: list[list[str]] = [[] for _ in names]
    for f, lines in by_file.items():
        lines.sort()
        header = lines[0][1]
        for _, text in lines:
            if text == "" or text == header:
                continue
            cells = [unquote(c) for c in text.split(",")]
            for i in range(len(names)):
                if i < len(cells) and cells[i] != "":
                    cells_by_col[i].append(cells[i])
    out = []
    for i, (name, cells) in enumerate(zip(names, cells_by_col)):
        if not cells:
            t = "STRING"
        elif all(_INT.fullmatch(c) and -(2**31) <= int(c) < 2**31 for c in cells):
            t = "INT"
        elif all(_INT.fullmatch(c) and -(2**63) <= int(c) < 2**63 for c in cells):
            t = "BIGINT"
        elif all(_INT.fullmatch(c) and abs(int(c)) < 10**38 for c in cells):
            t = f"DECIMAL({max(len(str(abs(int(c)))) for c in cells)},0)"
        elif all(_NUM.fullmatch(c) for c in cells):
            t = "DOUBLE"
        else:
            t = "STRING"
        out.append((i, name, t))
    return out


# ---------------------------------------------------------------- regression

def elastic_net(x: np.ndarray, y: np.ndarray, lam: float, alpha: float, iters: int = 200000, tol: float = 1e-13):
    """Minimize (1/2n)Σ(y−b−xβ)² + λαΣ|σβ| + λ(1−α)/(2σy)Σ(σβ)²: a direct solve without L1, else coordinate descent.

    Coordinate descent can stop short along nearly flat directions, so tests
    use it as an upper bound on the objective, not as the minimizer itself.

    Returns (intercept, beta). Constant columns get β = 0.
    """
    n, d = x.shape
    mu, sd = x.mean(0), x.std(0)
    ybar, sy = y.mean(), y.std()
    live = sd > 0
    z = np.zeros_like(x)
    z[:, live] = (x[:, live] - mu[live]) / sd[live]
    gram = z.T @ z / n
    corr = z.T @ (y - ybar) / n
    w = np.zeros(d)
    l1 = lam * alpha
    shrink = 1.0 + lam * (1.0 - alpha) / sy
    if alpha == 0.0:
        a = gram + (lam / sy) * np.eye(d)
        w = np.linalg.solve(a, corr)
        w[~live] = 0.0
    else:
        for _ in range(iters):
            biggest = 0.0
            for j in np.flatnonzero(live):
                rho = corr[j] - gram[j] @ w + gram[j, j] * w[j]
                new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (gram[j, j] + (shrink - 1.0))
                biggest = max(biggest, abs(new - w[j]))
                w[j] = new
            if biggest < tol * max(1.0, np.abs(w).max()):
                break
    beta = np.zeros(d)
    beta[live] = w[live] / sd[live]
    return ybar - beta @ mu, beta
