"""A plain-Python statement of the workbook intake rules, used to check the Spark jobs."""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

from loanflow.schema import MEASURES, RECORD_FIELDS


def load(folder):
    files = pq.read_table(f"{folder}/workbook_files.parquet").to_pylist()
    rows = pq.read_table(f"{folder}/sheet_rows.parquet").to_pylist()
    vocab = pq.read_table(f"{folder}/label_vocabulary.parquet").to_pylist()
    return files, rows, vocab


def grids(rows):
    by_file = defaultdict(dict)
    errors = {}
    for r in rows:
        if r["error"] is not None:
            errors[r["file"]] = r["error"]
        else:
            by_file[r["file"]][r["row_idx"]] = r["cells"]
    return by_file, errors


def status(files, rows):
    by_file, errors = grids(rows)
    has_rows = {r["file"] for r in rows}
    out = {}
    for f in files:
        if not f["file_name"].endswith(".xls"):
            out[f["path"]] = "ignored"
        elif f["path"] in errors:
            out[f["path"]] = "unreadable"
        elif f["path"] not in has_rows:
            out[f["path"]] = "empty"
        else:
            out[f["path"]] = "ok"
    return out


def ffill(cells):
    out, last = [], None
    for c in cells or []:
        last = c if c is not None else last
        out.append(last)
    return out


def labels(grid):
    top, sub = ffill(grid.get(4)), ffill(grid.get(5))
    out = []
    for i in range(max(len(top), len(sub))):
        a = top[i] if i < len(top) else None
        b = sub[i] if i < len(sub) else None
        if a is None and b is None:
            out.append(None)
            continue
        joined = " ".join(p.strip() for p in (a, b) if p is not None)
        out.append(re.sub(r"\s+", " ", joined).strip())
    return out


def vocabulary_names(vocab):
    known = {}
    for v in vocab:
        if v["kind"] == "identity":
            known[v["label"]] = v["code"]
    programs = [(v["label"], v["code"]) for v in vocab if v["kind"] == "program"]
    metrics = [(v["label"], v["code"]) for v in vocab if v["kind"] == "metric"]
    for p, pc in programs:
        for m, mc in metrics:
            for sep in (" ", "_", "."):
                known.setdefault(f"{p}{sep}{m}", f"{pc}_{mc}")
    return known


def snake(label):
    s = re.sub("[^a-z0-9]", "_", label.lower())
    s = re.sub("_+", "_", s).strip("_")
    for old, new in (("__of_", "_"), ("_of_", "_"), ("number_of", "count"), ("amount_of", "amount")):
        s = s.replace(old, new)
    return s


def names(file_labels, known):
    out, seen = [], defaultdict(int)
    for i, label in enumerate(file_labels):
        base = known.get(label) if label is not None else None
        if base is None:
            base = snake(label) if label is not None else ""
            base = base or f"col_{i}"
        seen[base] += 1
        out.append(base if seen[base] == 1 else f"{base}_{seen[base]}")
    return out


def number(cell):
    if cell is None:
        return Decimal(0)
    kept = re.sub(r"[^0-9.\-]", "", cell)
    try:
        d = Decimal(kept)
    except InvalidOperation:
        return Decimal(0)
    return d if d.is_finite() else Decimal(0)


def pad_id(cell):
    if cell is None:
        return None
    try:
        d = Decimal(cell.strip())
    except InvalidOperation:
        return cell
    if not d.is_finite() or d != d.to_integral_value():
        return cell
    digits = str(int(d))
    sign, body = ("-", digits[1:]) if digits.startswith("-") else ("", digits)
    room = 8 - len(sign)
    return sign + (body if len(body) >= room else body.rjust(room, "0"))


def norm(cell):
    return None if cell is None else cell.strip().upper()


def readable_grids(folder):
    files, rows, vocab = load(folder)
    st = status(files, rows)
    by_file, _ = grids(rows)
    names_of = {f["path"]: f["file_name"] for f in files}
    return {p: by_file[p] for p, s in st.items() if s == "ok"}, names_of, vocab, st


def body(grid):
    return [(i, cells) for i, cells in sorted(grid.items())
            if i >= 6 and cells is not None and any(c is not None for c in cells)]


def cleaned(folder):
    """Expected records of clean_workbooks, without the run time."""
    return [record for records in cleaned_by_file(folder).values() for record in records]


def cleaned_by_file(folder):
    """The same records, by the file that they come from."""
    readable, _, vocab, st = readable_grids(folder)
    counted = sum(1 for s in st.values() if s != "ignored")
    known = vocabulary_names(vocab)
    out = defaultdict(list)
    fields = [f for f in RECORD_FIELDS if f not in ("processed_timestamp", "source_files_count")]
    for path, grid in readable.items():
        slots = {}
        for i, n in enumerate(names(labels(grid), known)):
            slots[n] = i
        for _, cells in body(grid):
            rec = []
            for f in fields:
                i = slots.get(f)
                cell = cells[i] if i is not None and i < len(cells) else None
                if f == "ope_id":
                    rec.append(pad_id(cell))
                elif f in ("school_name", "state_code", "school_type"):
                    rec.append(norm(cell))
                elif f in MEASURES:
                    rec.append(int(number(cell)))
                else:
                    rec.append(cell)
            out[path].append(tuple(rec) + (counted,))
    return out
