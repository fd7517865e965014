"""Turning Spark rows and brute-force rows into comparable multisets."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _canon(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def spark_rows(df: DataFrame, columns: list[str] | None = None) -> Counter:
    columns = columns or df.columns
    exprs, decode = [], []
    for f in df.schema.fields:
        if f.name not in columns:
            continue
        c = F.col(f.name)
        t = f.dataType
        if isinstance(t, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(t, T.TimestampNTZType):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(t, T.BinaryType):
            c = F.hex(c)
        elif isinstance(t, (T.DateType, T.DecimalType)):
            c = c.cast("string")
        elif isinstance(t, (T.MapType, T.ArrayType, T.StructType)):
            c = F.to_json(c)
            decode.append(f.name)
        exprs.append(c.alias(f.name))
    out = Counter()
    for r in df.select(*exprs).collect():
        d = r.asDict()
        for name in decode:
            if d[name] is not None:
                d[name] = json.loads(d[name])
        out[tuple(_canon(d[c]) for c in columns)] += 1
    return out


def brute_rows(rows: list[dict], columns: list[str]) -> Counter:
    out = Counter()
    for r in rows:
        out[tuple(_canon(str(r[c]) if hasattr(r[c], "isoformat") and not isinstance(r[c], int) else r[c]) for c in columns)] += 1
    return out


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in spark: {only_a}\nonly in brute force: {only_b}"


def duck_value(v):
    import datetime as dt
    from decimal import Decimal

    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        d = v - dt.datetime(1970, 1, 1)
        return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds
    if isinstance(v, dt.date):
        return str(v)
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex().upper()
    return _canon(v)


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    out = Counter()
    for r in cur.fetchall():
        d = dict(zip(names, r))
        out[tuple(duck_value(d[c]) for c in columns)] += 1
    return out
