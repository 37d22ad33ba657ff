"""Sessions and dwell time against brute-force Python over invented client events.

The events include gaps of exactly 1800 s, sessions spanning many hours
(events every 20 minutes) and exact copies of events.
"""

from __future__ import annotations

import datetime as dt
import random

from armada.operators import engagement as eng
from armada.study import Study

SCHEMA = ("event_id long, user_id string, event_name string, page_name string, bot_id long, "
          "ingest_timestamp timestamp, event_date date")
BASE = dt.datetime(2024, 1, 5, 0, 0, 0)


def make_events(seed=1):
    rng = random.Random(seed)
    rows, eid = [], 0
    for u in range(6):
        t = BASE + dt.timedelta(seconds=rng.randint(0, 3600))
        for _ in range(rng.randint(5, 60)):
            gap = rng.choice([5, 60, 1799, 1800, 1801, 1200, 1200, 1200, 5000, 20000])
            t += dt.timedelta(seconds=gap)
            eid += 1
            row = (eid, f"u{u}", "page_view", rng.choice(["home", "chat", None]), rng.choice([None, 1, 2, 3]),
                   t, t.date())
            rows.append(row)
            if rng.random() < 0.1:
                rows.append(row)
    # a second event at the very same instant, ordered by event_id
    rows.append((eid + 1, "u0", "page_view", "home", 9, rows[0][5], rows[0][6]))
    return rows


def brute_sessions(rows):
    seen = {r[0]: r for r in rows}
    by_user = {}
    for r in sorted(seen.values(), key=lambda r: (r[1], r[5], r[0])):
        by_user.setdefault(r[1], []).append(r)
    out = []
    for user, evs in by_user.items():
        cur = None
        for r in evs:
            if cur is None or (r[5] - cur["last"]).total_seconds() > 1800:
                cur = {"user": user, "start": r[5], "last": r[5], "n": 0, "bots": set()}
                out.append(cur)
            cur["last"] = r[5]
            cur["n"] += 1
            if r[4] is not None:
                cur["bots"].add(r[4])
    return sorted((c["user"], c["start"], c["last"], c["n"], len(c["bots"])) for c in out)


def test_ui_sessions(spark):
    rows = make_events()
    df = eng.ui_sessions(spark.createDataFrame(rows, SCHEMA))
    got = sorted((r["user_id"], r["session_start"], r["session_end"], r["events"], r["bots"]) for r in df.collect())
    assert got == brute_sessions(rows)


def test_dwell_time(spark):
    rows = make_events(2)
    study = Study.of("exp", "2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z")
    asg = spark.createDataFrame([("exp", f"u{u}", str(u % 2), BASE, BASE.date()) for u in range(6)],
                                "experiment_id string, user_id string, variation_id string, "
                                "timestamp_assigned timestamp, event_date date")
    got = {r["variation"]: r for r in eng.dwell_time(spark.createDataFrame(rows, SCHEMA), asg, study).collect()}
    seen = {r[0]: r for r in rows}
    per_user = {}
    for r in sorted(seen.values(), key=lambda r: (r[1], r[5], r[0])):
        d = per_user.setdefault(r[1], {"prev": None, "sec": 0.0, "days": set(), "pages": set()})
        if d["prev"] is not None:
            g = (r[5] - d["prev"]).total_seconds()
            d["sec"] += 0 if g > 1800 else g
        d["prev"] = r[5]
        d["days"].add(r[6])
        if r[3] is not None:
            d["pages"].add(r[3])
    for arm in ("0", "1"):
        users = [d for u, d in per_user.items() if str(int(u[1:]) % 2) == arm]
        minutes = sum(d["sec"] for d in users) / 60
        assert abs(got[arm]["minutes"] - minutes) < 1e-9
        assert got[arm]["users"] == len(users)
        per_day = sum(d["sec"] / 60 / len(d["days"]) for d in users) / len(users)
        assert abs(got[arm]["mean_minutes_per_day"] - per_day) < 1e-9
