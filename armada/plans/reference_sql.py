"""Reference SQL (DuckDB dialect) stating what some queries return, as independent checks.

Each ``sql/<query>.sql`` file reads the raw tables by name and uses ``$X``
(experiment), ``$S``/``$E`` (window instants), ``$SD``/``$ED`` (their dates),
``$C`` (control arm), ``$AS`` (as-of instant), ``$T`` (item tag), ``$A``
(item date) and ``$Q`` (retention event) as placeholders.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

from armada.plans.params import DEFAULTS
from armada.study import Study

SQL_DIR = Path(__file__).with_name("sql")


def placeholders(settings: dict | None = None) -> dict[str, str]:
    conf = {**DEFAULTS, **(settings or {})}
    s = Study.of(conf["armada.experiment"], conf["armada.window.start"], conf["armada.window.end"],
                 conf["armada.control"])
    as_of = Study.of("", conf["armada.as_of"], conf["armada.as_of"]).start
    return {
        "X": s.experiment, "S": s.start.isoformat(sep=" "), "E": s.end.isoformat(sep=" "),
        "SD": s.start_date.isoformat(), "ED": s.end_date.isoformat(), "C": s.control,
        "AS": as_of.isoformat(sep=" "), "T": conf["armada.item.tag"], "A": conf["armada.item.after"],
        "Q": conf["armada.retention.event"],
    }


def reference_sql(settings: dict | None = None) -> dict[str, str]:
    """Query name -> SQL with the placeholders filled from ``settings`` (default parameters otherwise)."""
    values = placeholders(settings)
    return {p.stem: Template(p.read_text()).substitute(values) for p in sorted(SQL_DIR.glob("*.sql"))}
