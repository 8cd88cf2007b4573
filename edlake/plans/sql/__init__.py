"""DuckDB statements of what the SQL-expressible queries return, used to
check the Spark jobs. ``silver_layers.sql`` holds the shared layers as
common table expressions; each ``<query>.sql`` file holds the query's own
SELECT over them (or a whole statement when it starts with ``WITH``)."""

from __future__ import annotations

from importlib import resources

from edlake.functions.text import NA_TOKENS, PLAIN_DECIMAL

_EDGE = r"'^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$'"

# DuckDB forms of the four accepted timestamp layouts: a shape check that
# matches the Spark pattern's digit counts, then the parse.
_LAYOUTS = (
    (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
    (r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}", "%m/%d/%Y %H:%M:%S"),
    (r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AaPp][Mm]", "%m/%d/%Y %I:%M:%S %p"),
    (r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}", "%m/%d/%Y %H:%M"),
)


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, {_EDGE}, '', 'g')"


def _parse(expr: str) -> str:
    attempts = [
        f"CASE WHEN regexp_full_match({expr}, '{shape}') THEN try_strptime({expr}, '{fmt}') END"
        for shape, fmt in _LAYOUTS
    ]
    return f"coalesce({', '.join(attempts)})"


def silver_layers() -> str:
    text = resources.files(__package__).joinpath("silver_layers.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return body.format(
        na=_sql_list(NA_TOKENS),
        parse_merged=_parse("merged_datetime"),
        parse_arrival=_parse("(admission_date || ' ' || admission_time)"),
        decimal=PLAIN_DECIMAL.strip("^$"),
        trim_age=_trim("age"), trim_wait=_trim("wait_time_minutes"), trim_sat=_trim("satisfaction_score"),
        trim_flag=_trim("admitted_raw"), trim_gender=_trim("gender"), trim_race=_trim("race"),
        trim_department=_trim("department"),
    )


def _number(field: str, kind: str) -> str:
    """A JSON number, or a string of plain decimal text, as a double."""
    text = f"json_extract_string(body, '$.{field}')"
    return (f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.{field}') AS DOUBLE) "
            f"WHEN {kind} = 'VARCHAR' AND regexp_full_match({text}, '{PLAIN_DECIMAL.strip('^$')}') "
            f"THEN TRY_CAST({text} AS DOUBLE) END")


def _whole(field: str, kind: str) -> str:
    value = _number(field, kind)
    return f"CASE WHEN ({value}) = floor({value}) THEN {value} END"


def request_layers() -> str:
    text = resources.files(__package__).joinpath("request_layers.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return body.format(
        number_age=_number("age", "t_age"), number_wait=_number("wait_time_minutes", "t_wait"),
        whole_dep=_whole("department_id", "t_dep"), whole_hour=_whole("event_hour", "t_hour"),
        whole_dow=_whole("event_dayofweek", "t_dow"),
    )


LAYER_FILES = ("silver_layers.sql", "request_layers.sql")


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL over views named after the input tables.
    A file whose first line is ``-- requests`` builds on the request
    layers, any other on the silver layers."""
    silver, requests = silver_layers(), request_layers()
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        name = entry.name
        if not name.endswith(".sql") or name in LAYER_FILES:
            continue
        select = entry.read_text()
        if select.startswith("-- requests"):
            out[name[:-4]] = f"{requests}\n{select}"
        elif select.lstrip().upper().startswith("WITH"):
            out[name[:-4]] = select
        else:
            out[name[:-4]] = f"{silver}\n{select}"
    return out
