"""Declared schemas of the raw inputs and readers for them.

Each raw table is read with an explicit ``StructType`` so that types never
depend on inference.  ``Tables`` opens tables lazily by name under one root
folder (``<root>/<name>.parquet``); Spark prunes columns and pushes filters into
the scan, so reading a whole table here costs nothing until an operator uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, DATE = T.TimestampType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


EXPERIMENT_DOC_SCHEMA = _schema(
    ("id", S), ("name", S), ("project", S), ("hypothesis", S), ("description", S), ("owner", S),
    ("tags", T.ArrayType(S)), ("dateCreated", S), ("dateUpdated", S), ("archived", B),
    ("status", S), ("autoRefresh", B), ("hashAttribute", S), ("hashVersion", I),
    ("variations", T.ArrayType(_schema(("key", S)))),
    ("phases", T.ArrayType(_schema(("name", S), ("dateStarted", S), ("dateEnded", S)))),
    ("resultSummary", _schema(("status", S), ("winner", S))),
)

SCHEMAS: dict[str, T.StructType] = {
    "experiment_docs": EXPERIMENT_DOC_SCHEMA,
    "traffic_splits": _schema(("document_id", S), ("weights", T.ArrayType(_schema(("key", S), ("weight", D))))),
    "bot_catalog": _schema(("bot_id", L), ("title", S), ("tags", T.ArrayType(S)), ("created_at", TS)),
    "assignment_log": _schema(("experiment_id", S), ("user_id", S), ("variation_id", S),
                              ("timestamp_assigned", TS), ("event_date", DATE)),
    "user_first_visit": _schema(("user_id", S), ("first_visit_date", DATE), ("platform", S),
                                ("app_version", S)),
    "user_active_day": _schema(("user_id", S), ("active_date", DATE), ("keep_alive_flag", I)),
    "backend_log": _schema(("event_id", L), ("user_id", S), ("event_name", S), ("device_type", S),
                           ("ingest_timestamp", L), ("geo", S)),
    "chat_send_log": _schema(("event_id", L), ("user_id", S), ("bot_id", L), ("conversation_id", S),
                             ("conversation_length", I), ("method", S), ("ingest_timestamp", TS),
                             ("event_date", DATE)),
    "ui_event_log": _schema(("event_id", L), ("user_id", S), ("event_name", S), ("page_name", S),
                            ("bot_id", L), ("ingest_timestamp", TS), ("event_date", DATE)),
    "app_sessions": _schema(("session_id", S), ("user_id", S), ("event_date", DATE),
                            ("start_time", TS), ("end_time", TS)),
    "purchase_log": _schema(("order_id", S), ("user_id", S), ("event_date", DATE), ("type", S),
                            ("revenue", D), ("currency_code", S), ("new_subscription", B),
                            ("sub_date", TS), ("expiration_date", TS)),
    "store_notices": _schema(("notice_id", S), ("store", S), ("user_id", S),
                             ("notification_code", I), ("notification_type", S),
                             ("sub_date", TS), ("expiration_date", TS)),
    "ad_log": _schema(("event_id", L), ("user_id", S), ("event_date", DATE), ("event_time", TS),
                      ("kind", S), ("ad_unit", S), ("ad_revenue", D)),
}


#: Begins a ``root`` that is a database of the session's catalog.
CATALOG = "catalog:"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema (if it has one).

    A ``root`` of ``catalog:<database>`` names a database of the session's catalog instead; its table
    ``name`` may have further columns, which are left out, and other numeric types.
    """
    if root.startswith(CATALOG):
        table = spark.table(f"{root.removeprefix(CATALOG)}.{name}")
        return table.to(SCHEMAS[name]) if name in SCHEMAS else table
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the raw tables of one folder or catalog database: ``Tables(spark, root).chat_send_log``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
