"""Brute-force reading of CSV drops with Python's csv module, for comparison."""
import csv
import datetime
import re

import duckdb

from profitmart.sources.schemas import SOURCE_COLUMNS
NULLS = {'', 'None', 'NULL', 'null'}
WS = re.compile(r'^\s+|\s+$', re.UNICODE)
def clean(v):
    if v is None: return None
    if v in NULLS: return None
    return WS.sub('', v)
def parse(v, t):
    if v is None: return True, None
    if t in ('int','bigint','tinyint'):
        if not re.fullmatch(r'[+-]?[0-9]+', v): return False, None
        x = int(v); lim = {'tinyint':7,'int':31,'bigint':63}[t]
        return (-(2**lim) <= x < 2**lim), x
    if t == 'double':
        if not re.fullmatch(r'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?', v): return False, None
        return True, float(v)
    if t == 'date':
        if not re.fullmatch(r'[0-9]{4}-[0-9]{2}-[0-9]{2}', v): return False, None
        try: return True, datetime.date.fromisoformat(v)
        except ValueError: return False, None
    return True, v
def reference(folder):
    con = duckdb.connect()
    rows = con.execute(f"select file_name, line_no, source, line from '{folder}/csv_drops.parquet' order by file_name, line_no").fetchall()
    files = {}
    for f, n, s, line in rows:
        files.setdefault(f, (s, []))[1].append((n, line))
    report, typed, bad = {}, {s: [] for s in SOURCE_COLUMNS}, []
    for f, (s, lines) in files.items():
        decl = dict(SOURCE_COLUMNS[s])
        hdr = None; data = []
        for n, line in lines:
            fields = next(csv.reader([line])) if line != '' else ['']
            if n == 1: hdr = [WS.sub('', h) for h in fields]
            else: data.append((n, fields))
        hdr = hdr or []
        missing = sum(1 for c in decl if c not in hdr)
        extra = sum(1 for h in hdr if h not in decl)
        nbad = 0; out = []
        for n, fields in data:
            if len(fields) != len(hdr):
                nbad += 1; bad.append((f, n, s, 'field_count', None, None)); continue
            first = None
            for h, v in zip(hdr, fields):
                if h in decl:
                    ok, _ = parse(clean(v), decl[h])
                    if not ok: first = (h, v); break
            if first:
                nbad += 1; bad.append((f, n, s, 'bad_value', first[0], first[1])); continue
            rec = [f, n]
            for c, t in SOURCE_COLUMNS[s]:
                v = clean(fields[hdr.index(c)]) if c in hdr else None
                rec.append(parse(v, t)[1])
            out.append(tuple(rec))
        acc = nbad == 0 and missing == 0
        report[f] = (f, s, len(data), nbad, missing, extra, acc)
        if acc: typed[s].extend(out)
    return report, typed, bad
