"""SQL fragments and helpers shared by the reference queries."""

UTC_OFFSET = "INTERVAL 330 MINUTE"
LOCAL_DATE = f"(check_in + {UTC_OFFSET})::DATE"
LOCAL_MONTH = f"date_trunc('month', check_in + {UTC_OFFSET})::DATE"
WORKED_MICROS = "round(worked_hours * 3.6e9)::BIGINT"
IS_WORK_ROW = "coalesce(facility, '') NOT IN ('LEAVE', 'PUBLIC_HOLIDAY')"
DOOR_SIDE = """
CASE WHEN data_source = 'MSSQL' AND direction = 'in' OR data_source = 'MSACCESS' AND direction = 'main door In'
     THEN 'IN'
     WHEN data_source = 'MSSQL' AND direction = 'out' OR data_source = 'MSACCESS' AND direction = 'main door Out'
     THEN 'OUT'
     ELSE 'other' END"""


def hours_between_sql(start: str, end: str) -> str:
    """Return a SQL expression for the elapsed hours from `start` to `end`."""
    return f"((epoch_us({end}) - epoch_us({start})) / 3.6e9)"


def over(statement: str, **table_overrides: str) -> str:
    """Wrap `statement` in CTEs that shadow each named table with the result of its override query."""
    materialized_ctes = ", ".join(
        f"next_{name} AS MATERIALIZED ({sql})" for name, sql in table_overrides.items()
    )
    alias_ctes = ", ".join(
        f"{name} AS (SELECT * FROM next_{name})" for name in table_overrides
    )
    return f"WITH {materialized_ctes} SELECT * FROM (WITH {alias_ctes} SELECT * FROM ({statement}))"
