"""The stored event table: only days with news are written again."""

from __future__ import annotations

import datetime as dt
import os

from armada.plans import events, params
from armada.sources.tables import SCHEMAS


def test_only_days_with_new_rows_are_written_again(spark, tmp_path):
    """Made-up events; a server event comes again, dated earlier, and so moves to another day."""
    at = lambda day, hour=9: dt.datetime(2024, 1, day, hour)
    ms = lambda day: int(at(day).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    logs = {name: [] for name in events.events.SOURCES}
    logs["chat_send_log"] = [(1, "u", 7, "c", 1, "send", at(1), at(1).date()), (2, "", 7, "c", 1, "send", at(1), at(1).date()),
                             (3, "u", 7, "c", 1, "send", at(2), at(2).date()), (3, "u", 7, "c", 1, "send", at(2), at(2).date())]
    logs["backend_log"] = [(5, "u", "login", None, ms(6), None), (5, "v", "login", None, ms(6), None)]
    logs["app_sessions"] = [("s", "u", at(3).date(), at(3), at(3, 8)), ("t", "u", at(3).date(), at(3), at(3, 10))]

    def land(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")

    def files():
        root = f"{params.output_root(spark)}/unified_events/{params.slug(str(tmp_path))}/events"
        return {day: sorted(f for f in os.listdir(f"{root}/{day}") if f.endswith("parquet")) for day in os.listdir(root) if day.startswith("event_date")}

    for name, rows in logs.items():
        land(name, rows)
    run = lambda: sorted((r.source, r.event_id, r.user_id, r.event_date.day, r.amount) for r in events.unified_event_log(spark, str(tmp_path)).collect())
    first = [("app_sessions", "s", "u", 3, None), ("app_sessions", "t", "u", 3, 60.0), ("backend_log", "5", "u", 6, None),
             ("backend_log", "5", "v", 6, None), ("chat_send_log", "1", "u", 1, None), ("chat_send_log", "3", "u", 2, None)]
    assert run() == first
    before = files()
    assert run() == first and files() == before
    land("backend_log", [(5, "u", "login", None, ms(4), None)])
    land("chat_send_log", [(4, "w", 7, "c", 1, "send", at(2), at(2).date())])
    assert run() == sorted([*first[:2], ("backend_log", "5", "u", 4, None), *first[3:], ("chat_send_log", "4", "w", 2, None)])
    after = files()
    assert {day for day in after if after[day] != before.get(day)} == {f"event_date=2024-01-0{d}" for d in (2, 4, 6)}
    apart = spark.read.parquet(f"{params.output_root(spark)}/unified_events/{params.slug(str(tmp_path))}/without_user")
    assert [r.event_id for r in apart.collect()] == ["2"]
