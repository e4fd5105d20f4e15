"""Reports whose result SQL can state, compared with the SQL statement of each, run by DuckDB."""

import datetime
import decimal
from pathlib import Path

import duckdb
import pytest

from topicland.plans import jobs, reports

SQL_DIR = Path(reports.__file__).parent / "sql"
TABLES = ["messages", "committed_offsets", "landed_rows", "target_columns"]
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", NAMES)
def test_matches_its_sql_on_odd_tables(spark, odd_dir, name):
    query = getattr(reports, name, None) or getattr(jobs, name)
    expected = _rows(_duck(odd_dir).execute((SQL_DIR / f"{name}.sql").read_text()).fetchall())
    assert _rows(query(spark, odd_dir).collect()) == expected
