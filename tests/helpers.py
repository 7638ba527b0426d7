import math

import duckdb

TABLES = ["stops", "routes", "service_calendar", "trips", "stop_times", "sensor_sites", "sensor_counts",
          "weather_readings", "holidays", "accidents", "kb_entities", "graph_lines", "journey_requests",
          "cultural_events", "venues", "count_deliveries"]


def norm(v):
    import datetime as dt

    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(r):
    return tuple((x is None, str(type(x)), str(round(x, 6)) if isinstance(x, float) else str(x)) for x in r)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


class Bag(list):
    """Rows sorted by a rounded key; equality allows float differences of summation order."""

    def __eq__(self, other):
        return len(self) == len(other) and all(_close(tuple(a), tuple(b)) for a, b in zip(self, other))

    __hash__ = None


def bag(rows) -> list:
    return Bag(sorted((tuple(norm(x) for x in r) for r in rows), key=_key))


def duckdb_rows(folder: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return bag(con.execute(sql).fetchall())


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
