"""Small input tables built by tests, written as Parquet with the declared schemas."""

from __future__ import annotations

import datetime as dt

from loomkit.sources.tables import SCHEMAS, table_path

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            table_path(folder, name)
        )
    return folder


def element(page_id, position, tag, tag_code, x, y, ox, oy, w, h, tl, kind, minutes=0):
    return (page_id, position, tag, tag_code, x, y, ox, oy, w, h, tl, kind,
            T0 + dt.timedelta(minutes=minutes))


def page(page_id, host, dataset):
    return (page_id, host, f"https://{host}/p/{page_id}", dataset, T0)
