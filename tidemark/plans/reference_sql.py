"""Building blocks of the reference SQL used to test the warehouse models.

Each model module keeps the SQL that states what its models return as a
top-level constant next to the Spark code (``<MODEL>_SQL``).  The SQL is
written for DuckDB over the raw exports registered as views under their own
names, in the plain join form (theta joins, per-day expansion), so it checks
the rewritten Spark plans independently.  This module holds the shared CTEs
and the helper that chains them.
"""

from __future__ import annotations


def with_ctes(ctes: list[tuple[str, str]], final: str) -> str:
    """``WITH name AS (body), ... final`` with duplicate CTE names dropped."""
    seen: dict[str, str] = {}
    for name, body in ctes:
        seen.setdefault(name, body)
    if final.lstrip().upper().startswith("WITH"):
        final = f"SELECT * FROM (\n{final}\n)"
    parts = [f"{name} AS (\n{body}\n)" for name, body in seen.items()]
    return "WITH " + ",\n".join(parts) + "\n" + final


# The fiscal calendar of 2024-12-30 .. 2025-06-29 (fiscal 2025 months 1-6,
# 4-4-5 weeks), with the month-end freeze date found by a self join: a day of
# a month's last week takes Saturday (day 6) of the week before.
CALENDAR = """
SELECT d_date, year, month, week, day_week, n_weeks,
       CAST(week = n_weeks AS INTEGER) AS is_last_week,
       CAST(d_date - (day_week - 1) + 6 AS DATE) AS eoweek,
       CAST(d_date - ((week - 1) * 7 + day_week - 1) AS DATE) AS month_start,
       CAST(d_date - ((week - 1) * 7 + day_week - 1) + n_weeks * 7 - 1 AS DATE) AS eomonth
FROM (
  SELECT CAST(DATE '2024-12-30' + CAST(i AS INTEGER) AS DATE) AS d_date,
         2025 AS year,
         CAST((i // 7) // 13 * 3 + CASE WHEN (i // 7) % 13 < 4 THEN 1
                                        WHEN (i // 7) % 13 < 8 THEN 2 ELSE 3 END AS INTEGER) AS month,
         CAST((i // 7) % 13 - CASE WHEN (i // 7) % 13 < 4 THEN 0
                                   WHEN (i // 7) % 13 < 8 THEN 4 ELSE 8 END + 1 AS INTEGER) AS week,
         CAST(i % 7 + 1 AS INTEGER) AS day_week,
         CASE WHEN (i // 7) % 13 >= 8 THEN 5 ELSE 4 END AS n_weeks
  FROM range(182) t(i)
)
"""

CALENDAR_SOL = """
SELECT d.*, CASE WHEN d.is_last_week = 1 THEN p.d_date ELSE d.d_date END AS SOL_date
FROM calendar d
LEFT JOIN calendar p
  ON p.year = d.year AND p.month = d.month AND p.week = d.week - 1 AND p.day_week = 6
"""

CAL_CTES = [("calendar", CALENDAR), ("calendar_sol", CALENDAR_SOL)]


def snapshot_versions_sql(obs: str, key: str, attrs: list[str], sid: str,
                          open_if_last_seen: str | None = None) -> str:
    """Versions of daily observations in ``obs`` (key, d_date, attrs):
    greatest tuple per day (NULL lowest), runs of equal tuples.  With
    ``open_if_last_seen`` (a date literal) a run ending that day ends
    2099-12-31 instead."""
    end = "max(d_date)"
    if open_if_last_seen:
        end = (f"CASE WHEN max(d_date) = DATE '{open_if_last_seen}' "
               f"THEN DATE '2099-12-31' ELSE max(d_date) END")
    attr_list = ", ".join(attrs)
    order = ", ".join(f"{a} DESC NULLS LAST" for a in attrs)
    changed = " OR ".join(f"{a} IS DISTINCT FROM prev_{a}" for a in attrs)
    prevs = ", ".join(f"lag({a}) OVER (PARTITION BY {key} ORDER BY d_date) AS prev_{a}"
                      for a in attrs)
    return f"""
SELECT {sid}, {key}, {attr_list}, __start_date, __end_date,
       CAST(__end_date >= DATE '2025-06-30' AS INTEGER) AS __is_active
FROM (
  SELECT {key} || '|' || strftime(min(d_date), '%Y%m%d') || '|'
           || strftime({end}, '%Y%m%d') AS {sid},
         {key}, {", ".join(f"any_value({a}) AS {a}" for a in attrs)},
         min(d_date) AS __start_date, CAST({end} AS DATE) AS __end_date
  FROM (
    SELECT *, sum(CASE WHEN rn = 1 OR {changed} THEN 1 ELSE 0 END)
                OVER (PARTITION BY {key} ORDER BY d_date ROWS UNBOUNDED PRECEDING) AS run
    FROM (
      SELECT *, {prevs}, row_number() OVER (PARTITION BY {key} ORDER BY d_date) AS rn
      FROM (
        SELECT {key}, d_date, {attr_list} FROM (
          SELECT *, row_number() OVER (PARTITION BY {key}, d_date ORDER BY {order}) AS k
          FROM (SELECT DISTINCT {key}, d_date, {attr_list} FROM {obs})
        ) WHERE k = 1
      )
    )
  )
  GROUP BY {key}, run
)
"""
