"""Build small retail tables from dicts; columns not given are null."""

from __future__ import annotations

from datetime import datetime

from shelfwise.model import RAW_SCHEMAS, raw_schema
from shelfwise.retail import Retail


def frame(spark, table: str, rows: list[dict]):
    cols = [c for c, _ in RAW_SCHEMAS[table]]
    unknown = {k for row in rows for k in row} - set(cols)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(row.get(c) for c in cols) for row in rows],
                                 raw_schema(table))


def retail(spark, **tables: list[dict]) -> Retail:
    return Retail.from_frames(spark, **{t: frame(spark, t, rows) for t, rows in tables.items()})


def at(day: str, hour: int = 12) -> datetime:
    return datetime.fromisoformat(f"{day}T{hour:02d}:00:00")


STORES = [{"store_id": "ST001", "store_name": "North", "region": "R1", "store_size_category": "Flagship"},
          {"store_id": "ST002", "store_name": "South", "region": "R2", "store_size_category": "Boutique"}]
CATEGORIES = [{"category_id": "CAT01", "category_name": "Skincare"},
              {"category_id": "CAT02", "category_name": "Beauty Tools"},
              {"category_id": "CAT03", "category_name": "Fragrance"}]
