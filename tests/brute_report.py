"""Brute-force coverage, overview and participant report over collected rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import brute

NTZ_EPOCH = datetime(1970, 1, 1)


def _ntz(t):
    if t is None:
        return None
    d = t - NTZ_EPOCH
    return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds


class BruteStudy:
    def __init__(self, spark, folder):
        read = lambda n: [r.asDict() for r in spark.read.parquet(f"{folder}/{n}.parquet").collect()]
        rows = {}
        rows.update(brute.ios_rows(read("ios_log")))
        rows.update(brute.android_rows(read("android_log")))
        self.rows = rows
        self.days = brute.day_table(brute.records(rows))
        self.surveys = [(r["participantCode"], brute.datestamp(r["datestamp"])) for n in ("ema_wave1", "ema_wave2") for r in read(n)]
        self.harmonized = brute.harmonize(read("participant"))
        self.windows = brute.study_windows(self.harmonized, self.surveys)
        self.sensed, self.calendar, self.missing = brute.sensed_and_missing(self.days, self.windows)

    def stream_windows(self):
        by_key = defaultdict(list)
        for s, u, d in self.days:
            by_key[(s, u)].append(d)
        return {(s, u, a, b) for (s, u), ds in by_key.items() for a, b in brute.runs(ds)}

    def ema_windows(self):
        by_code = defaultdict(list)
        for c, ds in self.surveys:
            if c is not None and ds is not None:
                by_code[c].append(ds.date())
        return {(c, a, b) for c, ds in by_code.items() for a, b in brute.runs(ds)}

    def report(self):
        ov = [w for w in self.windows if w[1] is not None]
        people = {w[1] for w in ov}
        accounts = defaultdict(set)
        codes = defaultdict(set)
        for p, h, u, f, s, e in ov:
            accounts[h].add(u)
            codes[h].add(p)
        span = {}
        for (s, u, d), (n, a, b) in self.days.items():
            x = span.get(u, (a, b))
            span[u] = (min(x[0], a), max(x[1], b))
        runs = self.stream_windows()
        ema_runs = self.ema_windows()
        recorded = defaultdict(int)
        for u, d in self.sensed:
            recorded[u] += 1
        out = []
        for h in sorted(people):
            srows = [ds for c, ds in self.surveys if c in codes[h]]
            if not srows:
                continue
            count = sum(ds is not None for ds in srows) - 1
            missed = 70 - count
            pct = float(Decimal(missed * 100 / 70).quantize(Decimal("0.01"), ROUND_HALF_UP))
            dated = [ds for ds in srows if ds is not None]
            windows = defaultdict(list)
            for s, u, a, b in runs:
                if u in accounts[h]:
                    windows[s].append((a, b))
            for c, a, b in ema_runs:
                if c in codes[h]:
                    windows["EMA"].append((a, b))
            all_windows = {k: {"min": [str(a) for a, b in sorted(v)], "max": [str(b) for a, b in sorted(v)]} for k, v in windows.items()}
            spans = [span[u] for u in accounts[h] if u in span]
            started = any(w[4] is not None for w in ov if w[1] == h)
            miss = sorted((d, i) for (u, d, i) in self.missing if u in accounts[h])
            has_core = [u for u in accounts[h] if recorded.get(u)]
            starts = [w[4] for w in ov if w[1] == h and w[4] is not None]
            ends = [w[5] for w in ov if w[1] == h and w[5] is not None]
            out.append(
                {
                    "part_code_harm": h,
                    "ema_count": count,
                    "ema_missed": missed,
                    "ema_missed_pct": pct,
                    "all_windows": all_windows,
                    "oldest_ema_rec": _ntz(min(dated)) if dated else None,
                    "latest_ema_rec": _ntz(max(dated)) if dated else None,
                    "oldest_ps_rec": _ntz(brute.local_of(min(a for a, b in spans))[0]) if spans else None,
                    "latest_ps_rec": _ntz(brute.local_of(max(b for a, b in spans))[0]) if spans else None,
                    "dates_no_ps": [str(d) for d, i in miss] if started else None,
                    "days_no_ps": len(miss) if started else None,
                    "dates_no_ps_idx": [i for d, i in miss] if started else None,
                    "tot_days_ps": sum(recorded[u] for u in has_core) if has_core else None,
                    "start_date": str(min(starts)) if starts else None,
                    "end_date": str(max(ends)) if ends else None,
                }
            )
        return out
