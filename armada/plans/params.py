"""Job parameters: explicit arguments first, then Spark conf (``armada.*`` keys), then defaults.

A scheduled job sets, for example,
``spark.conf.set("armada.experiment", "chat_memory_v2")`` and the window keys
once, and every job in the session analyses the same experiment.  The
defaults describe a demonstration experiment and its main phase.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import SparkSession

from armada.session import shared_dir as session_shared_dir
from armada.study import Study

DEFAULTS = {
    "armada.experiment": "chat_memory_v2",
    "armada.window.start": "2024-01-03T12:00:00Z",
    "armada.window.end": "2024-02-20T12:00:00Z",
    "armada.control": "0",
    "armada.as_of": "2024-03-01T00:00:00Z",
    "armada.history.first": "2024-01-01",
    "armada.history.last": "2024-03-01",
    "armada.tag": "chat",
    "armada.item.tag": "ECONOMY",
    "armada.item.after": "2024-01-01",
    "armada.retention.event": "chat",
}


def setting(spark: SparkSession, key: str, value=None):
    """``value`` when given, else the session's ``key``, else the default."""
    if value is not None:
        return value
    return spark.conf.get(key, None) or DEFAULTS[key]


def study(spark: SparkSession, experiment=None, start=None, end=None, control=None) -> Study:
    return Study.of(setting(spark, "armada.experiment", experiment),
                    setting(spark, "armada.window.start", start),
                    setting(spark, "armada.window.end", end),
                    setting(spark, "armada.control", control))


def as_of(spark: SparkSession, value=None) -> dt.datetime:
    return Study.of("", setting(spark, "armada.as_of", value), "1970-01-01").start


def after_date(spark: SparkSession, value=None) -> dt.date:
    v = setting(spark, "armada.item.after", value)
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))


def output_root(spark: SparkSession) -> str:
    """Where jobs store their tables: ``armada.output.dir``, else a folder in the checkpoint dir.

    In local mode without any setting, a fresh folder is made for the session.
    """
    value = spark.conf.get("armada.output.dir", None)
    if value:
        return value.rstrip("/")
    return f"{shared_dir(spark)}/armada-tables"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; local sessions without one get a fresh folder."""
    return session_shared_dir(spark)


def slug(value) -> str:
    """A value as one folder name (characters other than letters, digits, '_', '.', '-' percent-encoded)."""
    return re.sub(r"[^A-Za-z0-9_.-]", lambda m: f"%{ord(m.group()):02X}", str(value))
