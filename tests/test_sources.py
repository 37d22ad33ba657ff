"""Raw tables from the session's catalog."""

from __future__ import annotations

from armada.sources.tables import SCHEMAS, Tables


def test_catalog_tables_match_the_folder(spark, sf001, tmp_path):
    """A saved copy with a further column and another order of columns reads like the files."""
    sessions = Tables(spark, sf001).app_sessions
    spark.sql(f"CREATE DATABASE armada_sources LOCATION '{tmp_path}/armada_sources'")
    try:
        sessions.selectExpr("1 AS extra", *reversed(sessions.columns)).write.saveAsTable("armada_sources.app_sessions")
        found = Tables(spark, "catalog:armada_sources").app_sessions
        assert found.columns == SCHEMAS["app_sessions"].fieldNames()
        assert found.count() == sessions.count() > 0
        assert found.exceptAll(sessions).isEmpty()
    finally:
        spark.sql("DROP DATABASE armada_sources CASCADE")
