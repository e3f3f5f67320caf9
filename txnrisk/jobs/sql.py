"""Shared fragments of the reference SQL (DuckDB dialect).

The tables are registered as views under their own names. These fragments
state the common definitions once: base rows, strict time parsing, distance
and the per-card counts.
"""

BASE = """base AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY txn_id) = 1
)"""

TS_FMT = "'%Y-%m-%d %H:%M:%S'"
DATE_FMT = "'%Y-%m-%d'"


def parse_ts(col: str) -> str:
    return (
        f"CASE WHEN strftime(try_strptime({col}, {TS_FMT}), {TS_FMT}) = {col} "
        f"THEN try_strptime({col}, {TS_FMT}) END"
    )


def parse_date(col: str) -> str:
    return (
        f"CASE WHEN strftime(try_strptime({col}, {DATE_FMT}), {DATE_FMT}) = {col} "
        f"THEN CAST(try_strptime({col}, {DATE_FMT}) AS DATE) END"
    )


def haversine(lat1: str, lon1: str, lat2: str, lon2: str, radius: str = "6371.0") -> str:
    a = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
        f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )
    return f"(2 * {radius} * asin(sqrt(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)))"


def nan_null(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


def norm_category(col: str) -> str:
    return f"translate(lower(trim({col}, ' ')), ' &/', '___')"


def norm_gender(col: str) -> str:
    return f"upper(trim({col}, ' '))"


# Row-local features over base rows, one row per txn_id.
FEATS = f"""feats AS (
  SELECT *,
    {parse_ts('trans_date_trans_time')} AS ts,
    {parse_date('dob')} AS dob_d,
    {haversine('lat', 'long', 'merch_lat', 'merch_long')} AS distance,
    {nan_null('amt')} AS amount
  FROM base
), feats2 AS (
  SELECT *,
    CAST(floor(date_diff('day', dob_d, CAST(ts AS DATE)) / 365) AS INTEGER) AS age,
    CAST(hour(ts) AS INTEGER) AS hr
  FROM feats
)"""

# Per-card counts over base rows with non-null card and time.
HISTORY = """hist AS (
  SELECT txn_id,
    count(*) OVER (PARTITION BY cc_num ORDER BY unix_time
                   RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING) AS velocity,
    row_number() OVER (PARTITION BY cc_num ORDER BY unix_time, txn_id) - 1 AS prior_frequency,
    row_number() OVER (PARTITION BY cc_num, unix_time ORDER BY txn_id) - 1 AS same_second_before,
    count(*) OVER (PARTITION BY cc_num, unix_time) AS same_second_rows
  FROM base WHERE unix_time IS NOT NULL AND cc_num IS NOT NULL
)"""
