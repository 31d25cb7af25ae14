"""DuckDB expression templates shared by the reference queries.

They state the parsing rules of ``orderlens.functions.timestamps`` in SQL so
the reference queries apply exactly the same rules.
"""


def iso_time(col: str) -> str:
    """Lenient ISO parse: yyyy-MM-dd HH:mm:ss or with a T; other text gives NULL."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_cast(replace({col}, 'T', ' ') AS TIMESTAMP) END)"
    )


def day_first_time(col: str) -> str:
    """Day-first d/M/yyyy H:mm, padded or not."""
    pat = "^(\\d{1,2})/(\\d{1,2})/(\\d{4}) (\\d{1,2}):(\\d{1,2})$"
    return (
        f"(CASE WHEN regexp_full_match({col}, '{pat[1:-1]}') THEN try_cast("
        f"printf('%04d-%02d-%02d %02d:%02d:00', "
        f"CAST(regexp_extract({col}, '{pat}', 3) AS INTEGER), "
        f"CAST(regexp_extract({col}, '{pat}', 2) AS INTEGER), "
        f"CAST(regexp_extract({col}, '{pat}', 1) AS INTEGER), "
        f"CAST(regexp_extract({col}, '{pat}', 4) AS INTEGER), "
        f"CAST(regexp_extract({col}, '{pat}', 5) AS INTEGER)) AS TIMESTAMP) END)"
    )


def elapsed_days(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 86400000000.0)"


def month_of(ts: str) -> str:
    return f"CAST(date_trunc('month', {ts}) AS DATE)"
