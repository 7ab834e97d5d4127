"""Writing small feed folders for tests, with the declared schemas.

Each table is written as one Parquet file ``<folder>/<name>.parquet`` so that both
Spark and DuckDB read it the same way.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import shutil
import tempfile

from vulnstate.schemas import TABLE_SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def write_feeds(spark, tables: dict[str, list[dict]]) -> str:
    """Write every feed table (missing ones empty) into a fresh folder; return the folder."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in TABLE_SCHEMAS.items():
        rows = tables.get(name, [])
        df = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
        scratch = os.path.join(root, f"_{name}")
        df.coalesce(1).write.parquet(scratch)
        part = sorted(glob.glob(os.path.join(scratch, "part-*.parquet")))[0]
        shutil.move(part, os.path.join(root, f"{name}.parquet"))
        shutil.rmtree(scratch)
    return root


def nvd_cve(cve_id, status="Analyzed", modified="2024-12-01T10:00:00.000", v31=None, v30=None, v2=None,
            descriptions=None, urls=None):
    """An NVD ``cve`` struct as a dict; metric lists hold (score, vector) pairs."""
    def metric(lst):
        if lst is None:
            return None
        return [{"cvssData": {"baseScore": s, "vectorString": v}} for s, v in lst]

    return {
        "id": cve_id,
        "vulnStatus": status,
        "lastModified": modified,
        "descriptions": [{"lang": lang, "value": value} for lang, value in (descriptions or [])],
        "metrics": {"cvssMetricV31": metric(v31), "cvssMetricV30": metric(v30), "cvssMetricV2": metric(v2)},
        "references": [{"url": u} for u in (urls or [])],
    }


def osv_affected(name, ecosystem, fixes):
    """One affected entry with one range per list of fixed values (None for an introduced event)."""
    ranges = []
    for events in fixes:
        ranges.append(
            {
                "type": "ECOSYSTEM",
                "events": [{"introduced": "0", "fixed": None}]
                + [{"introduced": None, "fixed": f} for f in events],
            }
        )
    package = None if name is None and ecosystem is None else {"name": name, "ecosystem": ecosystem}
    return {"package": package, "ranges": ranges}


def body(pairs) -> str:
    """A JSON object text from (key, value) pairs, keeping repeated keys."""
    parts = []
    for k, v in pairs:
        inner = body(v) if isinstance(v, list) and v and isinstance(v[0], tuple) else json.dumps(v)
        if isinstance(v, list) and not v:
            inner = "{}"
        parts.append(json.dumps(k) + ": " + inner)
    return "{" + ", ".join(parts) + "}"
