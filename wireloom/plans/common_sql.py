"""Shared SQL fragments for the DuckDB reference queries. All timestamps are timezone-naive UTC."""


def _utc_subquery(table: str, *columns: str) -> str:
    naive_timestamps = ", ".join(
        f"make_timestamp(epoch_us({column})) AS {column}" for column in columns
    )
    return f"(SELECT * REPLACE ({naive_timestamps}) FROM {table})"


FIREWALL_LOG = _utc_subquery("firewall_log", "arrived_at")
SITE_FLOWS = _utc_subquery("site_flows", "start_time")
TRAFFIC_CHANGELOG = _utc_subquery("traffic_changelog", "stored_at", "window_start")
THREAT_CHANGELOG = _utc_subquery("threat_changelog", "stored_at", "window_start")
THREAT_STORE = _utc_subquery("threat_store", "stored_at", "receive_time")


def strip_whitespace(line: str) -> str:
    return f"trim({line}, ' ' || chr(9) || chr(10) || chr(13))"


def fields(line: str) -> str:
    """Return SQL that splits a delimited line into a list of fields. DuckDB lists are 1-indexed."""
    raw = f"""regexp_extract_all(',' || {strip_whitespace(line)}, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)"""
    unquoted = """replace(regexp_extract(x, '^"((?:[^"]|"")*)', 1), '""', '"')"""
    return f"""list_transform({raw}, lambda x: nullif(if(starts_with(x, '"'), {unquoted}, x), ''))"""


def parse_counter(text: str) -> str:
    return (
        f"if(regexp_full_match({text}, '-?[0-9]+'), TRY_CAST({text} AS BIGINT), NULL)"
    )


def parse_log_time(text: str) -> str:
    parsed = f"try_strptime({text}, '%Y/%m/%d %H:%M:%S')"
    return f"if(strftime({parsed}, '%Y/%m/%d %H:%M:%S') = {text}, {parsed}, NULL)"


def is_local(address: str) -> str:
    return (
        rf"coalesce(regexp_full_match({address}, '10\.[0-9]+\.[0-9]+\.[0-9]+'), false)"
    )


def file_day(pattern: str, year: int, separator: str) -> str:
    month_day = f"regexp_extract(file_name, '^{pattern}', 1)"
    return f"try_strptime('{year} ' || {month_day}, '%Y %m{separator}%d')::DATE"


def lower_median(value: str) -> str:
    return f"quantile_disc({value}, 0.5)"


# One row per flow and distinct local endpoint, with the other endpoint as its peer.
ENTITY_FLOWS = f"""(
SELECT *, source_ip AS entity, dest_ip AS peer FROM {SITE_FLOWS} WHERE contains(source_ip, 'site_ip')
UNION ALL
SELECT *, dest_ip, source_ip FROM {SITE_FLOWS}
WHERE contains(dest_ip, 'site_ip') AND dest_ip IS DISTINCT FROM source_ip
)"""
