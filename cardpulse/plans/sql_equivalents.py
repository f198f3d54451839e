"""Plain SQL statements of what several jobs return.

Each constant is standard SQL over views named after the input tables
(payments, disputes, ...).  They state the results row by row, with window
functions over whole customers, which is fine for checking small tables but
is not how the jobs run at scale.  The test suite runs them in DuckDB and
compares them with the Spark jobs.
"""

from __future__ import annotations

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

ISO_DATE_TIME = (
    r"^\d{4}-\d{2}-\d{2}T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?"
    r"(?:(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))(?:\[[A-Za-z][A-Za-z0-9~/._+-]*\])?)?$"
)


def _lower(col: str) -> str:
    return f"translate({col}, '{_UPPER}', '{_LOWER}')"


CREDIT = f"coalesce({_lower('payment_method')} = 'credit card', false)"
DEBIT = f"coalesce({_lower('payment_method')} = 'debit card', false)"
DATE10 = (
    "CASE WHEN regexp_matches(substr(transaction_date, 1, 10), '^\\d{4}-\\d{2}-\\d{2}$') "
    "THEN TRY_CAST(substr(transaction_date, 1, 10) AS DATE) END"
)
REASON = f"""CASE
  WHEN key IS NULL THEN 'missing_key'
  WHEN payment_method IS NULL THEN 'missing_method'
  WHEN ({DATE10}) IS NULL THEN 'bad_date'
  WHEN {CREDIT} AND NOT coalesce(regexp_matches(transaction_date, '{ISO_DATE_TIME}'), false)
    THEN 'bad_credit_time'
END"""
LOCAL_TIME = (
    "TRY_CAST(regexp_extract(transaction_date, "
    "'^(\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}(?::\\d{2}(?:\\.\\d{1,6})?)?)', 1) AS TIMESTAMP)"
)

VALIDATE_TRANSACTIONS_SQL = f"SELECT seq, key, {REASON} AS reject_reason FROM payments"

CLASSIFY_METHODS_SQL = f"""SELECT seq, payment_method,
  CASE WHEN {CREDIT} THEN 'credit' WHEN {DEBIT} THEN 'debit' ELSE 'other' END AS method_class
FROM payments"""

# Accepted rows with the fold inputs.
_FOLD = f"""acc AS (
  SELECT seq, record_ts, key,
    {CREDIT} AS cred, {DEBIT} AS deb,
    {DATE10} AS d10,
    CASE WHEN {CREDIT} THEN {LOCAL_TIME} END AS ctime,
    CAST(coalesce(amount, 0) AS DECIMAL(38, 4)) AS amt,
    epoch_us(record_ts) // 60000000 AS b60,
    epoch_us(record_ts) // 600000000 AS b600,
    epoch_us(record_ts) // 3600000000 AS b3600,
    epoch_us(record_ts) // 10800000000 AS b10800,
    epoch_us(record_ts) // 86400000000 AS b86400
  FROM payments WHERE ({REASON}) IS NULL
)"""

_W = "PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def _count(size: int) -> str:
    return (
        f"count(*) OVER (PARTITION BY key, b{size} ORDER BY seq "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )


PROFILE_HISTORY_SQL = f"""WITH {_FOLD},
numbered AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq) AS rn FROM acc),
h AS (
  SELECT seq, record_ts, key AS customer_id,
    {_count(60)} AS trx_1m, {_count(600)} AS trx_10m, {_count(3600)} AS trx_1h,
    {_count(10800)} AS trx_3h, {_count(86400)} AS trx_24h,
    last_value(CASE WHEN deb THEN d10 END IGNORE NULLS) OVER ({_W}) AS last_debit_date,
    last_value(CASE WHEN cred THEN d10 END IGNORE NULLS) OVER ({_W}) AS last_credit_date,
    last_value(CASE WHEN cred THEN ctime END IGNORE NULLS) OVER ({_W}) AS last_time_using_credit,
    rn - coalesce(max(CASE WHEN cred THEN rn END) OVER ({_W}), 0) AS trx_count_since_last_credit,
    CAST(sum(amt) OVER ({_W}) AS DOUBLE) AS total_amount
  FROM numbered
)
SELECT * FROM h"""

CUSTOMER_PROFILES_SQL = f"""WITH hist AS ({PROFILE_HISTORY_SQL})
SELECT customer_id, trx_1m, trx_10m, trx_1h, trx_3h, trx_24h, last_debit_date,
  last_credit_date, last_time_using_credit, trx_count_since_last_credit, total_amount
FROM hist QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) = 1"""

_SIZES = [(60, "trx_1m"), (600, "trx_10m"), (3600, "trx_1h"), (10800, "trx_3h"), (86400, "trx_24h")]
_LABELS = {60: "1m", 600: "10m", 3600: "1h", 10800: "3h", 86400: "24h"}
_PROFILE = (
    "customer_id, trx_1m, trx_10m, trx_1h, trx_3h, trx_24h, last_debit_date, last_credit_date, "
    "last_time_using_credit, trx_count_since_last_credit, total_amount"
)
_ACTIVITY = "customer_id, last_debit_date, last_credit_date, last_time_using_credit, trx_count_since_last_credit, total_amount"


def _last_per_key(body: str, cols: str) -> str:
    return (
        f"SELECT {cols} FROM ({body}) AS h "
        "QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) = 1"
    )


CUSTOMER_TOTALS_SQL = """SELECT key AS customer_id,
  CAST(sum(CAST(coalesce(amount, 0) AS DECIMAL(38, 4))) AS DOUBLE) AS total_amount
FROM payments WHERE key IS NOT NULL GROUP BY key"""

ACTIVITY_PROFILE_SQL = _last_per_key(PROFILE_HISTORY_SQL, _ACTIVITY)
LAST_DEBIT_SQL = _last_per_key(PROFILE_HISTORY_SQL, "customer_id, last_debit_date")
LAST_CREDIT_SQL = _last_per_key(PROFILE_HISTORY_SQL, "customer_id, last_credit_date, last_time_using_credit")
SINCE_LAST_CREDIT_SQL = _last_per_key(PROFILE_HISTORY_SQL, "customer_id, trx_count_since_last_credit")
CUSTOMER_PROFILES_V1_SQL = _last_per_key(
    PROFILE_HISTORY_SQL,
    "customer_id AS key, trx_1m, trx_10m, trx_1h, trx_3h, trx_24h, last_debit_date, last_credit_date, "
    "last_time_using_credit, trx_count_since_last_credit",
)
JOIN_HORIZONS_SQL = _last_per_key(PROFILE_HISTORY_SQL, "customer_id, trx_1m, trx_10m, trx_1h, trx_3h, trx_24h")
PIVOT_HORIZONS_SQL = JOIN_HORIZONS_SQL
LATEST_PROFILES_SQL = _last_per_key(PROFILE_HISTORY_SQL, "seq, record_ts, " + _PROFILE)
RUNNING_TOTAL_SQL = f"SELECT seq, customer_id, total_amount FROM ({PROFILE_HISTORY_SQL}) AS h"
RUNNING_ACTIVITY_SQL = (
    "SELECT seq, customer_id, last_debit_date, last_credit_date, last_time_using_credit, "
    f"trx_count_since_last_credit FROM ({PROFILE_HISTORY_SQL}) AS h"
)
RUNNING_VELOCITY_SQL = f"SELECT seq, customer_id, trx_1m, trx_10m, trx_1h, trx_3h, trx_24h FROM ({PROFILE_HISTORY_SQL}) AS h"
SCORE_TRANSACTIONS_SQL = (
    "SELECT seq, customer_id, trx_1m, trx_10m, trx_1h, trx_3h, trx_24h, trx_1m < 3 AS is_transaction_legit "
    f"FROM ({PROFILE_HISTORY_SQL}) AS h"
)
COALESCED_PROFILE_UPDATES_SQL = f"""SELECT to_timestamp(epoch_us(record_ts) // 1000000) AS interval_start,
  seq, record_ts, {_PROFILE}
FROM ({PROFILE_HISTORY_SQL}) AS h
QUALIFY row_number() OVER (PARTITION BY customer_id, epoch_us(record_ts) // 1000000 ORDER BY seq DESC) = 1"""

TUMBLING_COUNTS_SQL = f"""WITH {_FOLD}
""" + "\nUNION ALL\n".join(
    f"SELECT key AS customer_id, CAST({s} AS BIGINT) AS size_seconds, to_timestamp(b{s} * {s}) AS window_start, "
    f"to_timestamp((b{s} + 1) * {s}) AS window_end, count(*) AS n FROM acc GROUP BY key, b{s}"
    for s, _ in _SIZES
)

MERGE_HORIZONS_SQL = f"""WITH {_FOLD}
""" + "\nUNION ALL\n".join(
    f"SELECT key AS customer_id, '{_LABELS[s]}' AS horizon, to_timestamp(b{s} * {s}) AS window_start, "
    f"count(*) AS n FROM acc GROUP BY key, b{s}"
    for s, _ in _SIZES
)

LATEST_WINDOW_COUNT_SQL = f"""WITH {_FOLD},
last AS (SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1)
""" + "\nUNION ALL\n".join(
    f"SELECT l.key AS customer_id, CAST({s} AS BIGINT) AS size_seconds, "
    f"(SELECT count(*) FROM acc a WHERE a.key = l.key AND a.b{s} = l.b{s}) AS n FROM last l"
    for s, _ in _SIZES
)

# Stream time and the late-data rule, per row and size.
_STREAM = f"""{_FOLD},
st AS (
  SELECT *, max(record_ts) OVER ({_W}) AS stream_ts,
    row_number() OVER (PARTITION BY key ORDER BY seq) AS rn
  FROM acc
),
taken AS (
  SELECT *, {", ".join(f"epoch_us(stream_ts) < b{s} * {s * 1000000} + 86400000000 AS k{s}" for s, _ in _SIZES)}
  FROM st
)"""

DROP_LATE_SQL = f"WITH {_STREAM}\n" + "\nUNION ALL\n".join(
    f"SELECT seq, key AS customer_id, CAST({s} AS BIGINT) AS size_seconds, "
    f"to_timestamp(b{s} * {s}) AS window_start, NOT k{s} AS is_late FROM taken"
    for s, _ in _SIZES
)

STREAM_TUMBLING_COUNTS_SQL = f"WITH {_STREAM}\n" + "\nUNION ALL\n".join(
    f"SELECT key AS customer_id, CAST({s} AS BIGINT) AS size_seconds, to_timestamp(b{s} * {s}) AS window_start, "
    f"to_timestamp((b{s} + 1) * {s}) AS window_end, count(*) AS n FROM taken WHERE k{s} GROUP BY key, b{s}"
    for s, _ in _SIZES
)

_STREAM_HISTORY = f"""WITH {_STREAM},
own AS (
  SELECT *, {", ".join(
      f"CASE WHEN k{s} THEN sum(CASE WHEN k{s} THEN 1 ELSE 0 END) OVER (PARTITION BY key, b{s} ORDER BY seq "
      f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS n{s}" for s, _ in _SIZES)}
  FROM taken
)
SELECT seq, record_ts, key AS customer_id,
  {", ".join(f"last_value(n{s} IGNORE NULLS) OVER ({_W}) AS {c}" for s, c in _SIZES)},
  last_value(CASE WHEN deb THEN d10 END IGNORE NULLS) OVER ({_W}) AS last_debit_date,
  last_value(CASE WHEN cred THEN d10 END IGNORE NULLS) OVER ({_W}) AS last_credit_date,
  last_value(CASE WHEN cred THEN ctime END IGNORE NULLS) OVER ({_W}) AS last_time_using_credit,
  rn - coalesce(max(CASE WHEN cred THEN rn END) OVER ({_W}), 0) AS trx_count_since_last_credit,
  CAST(sum(amt) OVER ({_W}) AS DOUBLE) AS total_amount
FROM own"""

STREAM_PROFILES_SQL = _last_per_key(_STREAM_HISTORY, _PROFILE)
STREAM_VELOCITY_SQL = _last_per_key(_STREAM_HISTORY, "customer_id, trx_1m, trx_10m, trx_1h, trx_3h, trx_24h")
STREAM_ACTIVITY_SQL = ACTIVITY_PROFILE_SQL

QUARANTINE_SUMMARY_SQL = f"""SELECT CAST(to_timestamp(epoch_us(record_ts) // 86400000000 * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
  reason AS reject_reason, count(*) AS rows, count(DISTINCT key) AS distinct_keys
FROM (SELECT record_ts, key, {REASON} AS reason FROM payments) AS t
WHERE reason IS NOT NULL GROUP BY 1, 2"""

_LABELS_CTE = """labels AS (
  SELECT transaction_id,
    CASE WHEN bool_or(coalesce(is_fraud, false)) THEN 'fraud'
         WHEN count(*) = count(*) FILTER (WHERE is_fraud = false) THEN 'legit'
         ELSE 'unlabelled' END AS actual
  FROM disputes GROUP BY transaction_id
)"""

EVALUATE_SCORING_RULE_SQL = f"""WITH hist AS ({PROFILE_HISTORY_SQL}),
tx AS (SELECT seq, transaction_id FROM payments),
{_LABELS_CTE}
SELECT h.trx_1m < 3 AS is_transaction_legit, coalesce(l.actual, 'unlabelled') AS actual, count(*) AS payments
FROM hist h JOIN tx USING (seq) LEFT JOIN labels l ON l.transaction_id = tx.transaction_id
GROUP BY 1, 2"""

DISPUTED_PAYMENT_PROFILES_SQL = f"""WITH hist AS ({PROFILE_HISTORY_SQL}),
tx AS (SELECT seq, transaction_id FROM payments)
SELECT d.dispute_id, h.seq, h.customer_id, h.trx_1m, h.trx_10m, h.trx_1h, h.trx_3h, h.trx_24h,
  h.trx_count_since_last_credit, h.total_amount, d.is_fraud
FROM disputes d JOIN tx ON tx.transaction_id = d.transaction_id JOIN hist h ON h.seq = tx.seq"""

UPSERT_TRANSACTIONS_SQL = """WITH batch AS (
  SELECT * EXCLUDE (amount), coalesce(amount, 0.0) AS amount FROM payments
  WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) = 1
)
SELECT transaction_id, account_number, customer_id, amount, currency, payment_method, payment_type,
  transaction_date, country, city, merchant_name, status FROM stored_txns
WHERE transaction_id NOT IN (SELECT transaction_id FROM batch)
UNION ALL
SELECT transaction_id, account_number, customer_id, amount, currency, payment_method, payment_type,
  transaction_date, country, city, merchant_name, status FROM batch"""

FEED_THROUGHPUT_SQL = """WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
  FROM (SELECT * FROM feed_records UNION ALL SELECT * FROM profile_messages) AS u
)
SELECT topic, to_timestamp(epoch_us("timestamp") // 3600000000 * 3600) AS window_start,
  count(*) AS records, CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS bytes,
  count(*) / 3600.0 AS records_per_second, sum(coalesce(octet_length(value), 0)) / 3600.0 AS bytes_per_second
FROM recs GROUP BY 1, 2"""


_CAMEL = [
    ("transaction_id", "transactionId"), ("account_number", "accountNumber"), ("customer_id", "customerId"),
    ("amount", "amount"), ("currency", "currency"), ("payment_method", "paymentMethod"),
    ("payment_type", "paymentType"), ("transaction_date", "transactionDate"), ("country", "country"),
    ("city", "city"), ("merchant_name", "merchantName"), ("status", "status"),
]
_NUMERIC_TEXT = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"


def _is_object(v: str) -> str:
    return f"coalesce(CASE WHEN json_valid({v}) THEN json_type({v}) = 'OBJECT' END, false)"


def _amount(v: str, name: str = "amount") -> str:
    """(value, is_bad) SQL of a JSON amount field."""
    t = f"json_type({v}, '$.\"{name}\"')"
    s = f"json_extract_string({v}, '$.\"{name}\"')"
    value = (
        f"CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN 0.0 "
        f"WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST({s} AS DOUBLE) "
        f"WHEN {t} = 'VARCHAR' AND regexp_matches({s}, '{_NUMERIC_TEXT}') THEN TRY_CAST({s} AS DOUBLE) END"
    )
    return value, f"(({value}) IS NULL)"


def _text(v: str, name: str) -> str:
    return f"json_extract_string({v}, '$.\"{name}\"')"


_CAMEL_LIST = ", ".join(f"'{c}'" for _, c in _CAMEL)

DECODE_FEED_SQL = f"""WITH recs AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp",
    decode(key) AS key, CASE WHEN {_is_object('decode(value)')} THEN decode(value) END AS v
  FROM feed_records WHERE topic = 'txn-replay'
),
r AS (
  SELECT *, CASE
    WHEN v IS NULL THEN 'malformed_json'
    WHEN len(list_filter(json_keys(v), lambda k: k NOT IN ({_CAMEL_LIST}))) > 0 THEN 'unknown_field'
    WHEN {_amount('v')[1]} THEN 'bad_amount' END AS reject_reason
  FROM recs
)
SELECT "partition", "offset", "timestamp", key,
  {", ".join(f"CASE WHEN reject_reason IS NULL THEN {(_amount('v')[0] if s == 'amount' else _text('v', c))} END AS {s}" for s, c in _CAMEL)},
  reject_reason
FROM r"""

NORMALIZE_DIALECTS_SQL = f"""WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
    CASE WHEN {_is_object('decode(value)')} THEN decode(value) END AS v
  FROM feed_records
)
SELECT topic, "partition", "offset",
  {", ".join(
      (f"CASE WHEN json_type(v, '$.amount') IS NULL OR json_type(v, '$.amount') = 'NULL' THEN 0.0 "
       f"ELSE ({_amount('v')[0]}) END AS amount") if s == 'amount'
      else (f"coalesce({_text('v', s)}, {_text('v', c)}) AS {s}" if s != c else f"{_text('v', s)} AS {s}")
      for s, c in _CAMEL)}
FROM recs WHERE v IS NOT NULL"""

_PROFILE_NAMES = [
    ("trx_1m", "trxCountLastMinute"), ("trx_10m", "trxCountLast10Minutes"), ("trx_1h", "trxCountLastHour"),
    ("trx_3h", "trxCountLast3Hours"), ("trx_24h", "trxCountLast24Hours"),
]

READ_PROFILE_FEED_SQL = f"""WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "offset", "timestamp", decode(key) AS key,
    CASE WHEN {_is_object('decode(value)')} THEN decode(value) END AS v
  FROM profile_messages
)
SELECT "offset", "timestamp", key, {_text('v', 'clientId')} AS customer_id,
  {", ".join(f"coalesce(TRY_CAST({_text('v', n)} AS BIGINT), 0) AS {c}" for c, n in _PROFILE_NAMES)},
  CASE WHEN regexp_matches({_text('v', 'last_debit_date')}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
    THEN TRY_CAST({_text('v', 'last_debit_date')} AS DATE) END AS last_debit_date,
  CASE WHEN regexp_matches({_text('v', 'last_credit_date')}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
    THEN TRY_CAST({_text('v', 'last_credit_date')} AS DATE) END AS last_credit_date,
  CASE WHEN regexp_matches({_text('v', 'last_time_using_credit')}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}(?::\\d{{2}}(?:\\.\\d{{1,9}})?)?$')
    THEN TRY_CAST({_text('v', 'last_time_using_credit')} AS TIMESTAMP) END AS last_time_using_credit,
  coalesce(TRY_CAST({_text('v', 'trx_count_since_last_credit')} AS BIGINT), 0) AS trx_count_since_last_credit,
  coalesce(TRY_CAST({_text('v', 'totalTxAmount')} AS DOUBLE), 0.0) AS total_amount
FROM recs WHERE v IS NOT NULL"""

MODEL_FEATURES_SQL = f"""SELECT "offset", customer_id, trx_1m, trx_10m, trx_1h, trx_3h, trx_24h
FROM ({READ_PROFILE_FEED_SQL}) AS p WHERE customer_id IS NOT NULL"""

COMPLETE_PROFILES_SQL = f"""SELECT * FROM ({READ_PROFILE_FEED_SQL}) AS p
WHERE trx_1m > 0 AND trx_10m > 0 AND trx_1h > 0 AND trx_3h > 0 AND trx_24h > 0"""

SCORE_PROFILE_FEED_SQL = f"SELECT *, trx_1m < 3 AS is_transaction_legit FROM ({MODEL_FEATURES_SQL}) AS f"
SCORE_FEATURES_SQL = f"SELECT \"offset\", customer_id, trx_1m < 3 AS is_transaction_legit FROM ({MODEL_FEATURES_SQL}) AS f"
FIRST_PROFILES_SQL = f"SELECT * FROM ({MODEL_FEATURES_SQL}) AS f ORDER BY \"offset\" LIMIT 1"

READ_JSON_REQUESTS_SQL = f"""WITH r AS (
  SELECT request_id, received_at, v, CASE
    WHEN content_type IS NULL OR NOT starts_with({_lower('content_type')}, 'application/json') THEN 'unsupported_media_type'
    WHEN v IS NULL THEN 'malformed_json'
    WHEN {_amount('v')[1]} THEN 'bad_amount' END AS reject_reason
  FROM (SELECT *, CASE WHEN {_is_object('body')} THEN body END AS v FROM api_requests) AS a
)
SELECT request_id, received_at,
  {", ".join(f"CASE WHEN reject_reason IS NULL THEN {(_amount('v')[0] if s == 'amount' else _text('v', s))} END AS {s}" for s, _ in _CAMEL)},
  reject_reason
FROM r"""

FAN_OUT_REQUESTS_SQL = f"""SELECT request_id, CAST(i AS INTEGER) AS copy,
  {_text('body', 'customer_id')} || CAST(i AS VARCHAR) AS key, {_text('body', 'customer_id')} AS customer_id
FROM api_requests, range(10) AS t(i)
WHERE {_is_object('body')} AND json_type(body, '$.customer_id') = 'VARCHAR'"""

_CSV_FIELD = r',((?:"(?:[^"]|"")*")?[^,]*)'


def _csv_field(i: int) -> str:
    tok = f"toks[{i + 1}]"
    text = (
        f"CASE WHEN length({tok}) >= 2 AND starts_with({tok}, '\"') AND ends_with({tok}, '\"') "
        f"THEN replace({tok}[2:-2], '\"\"', '\"') ELSE {tok} END"
    )
    return f"nullif({text}, '')"


READ_CSV_UPLOADS_SQL = f"""WITH l AS (
  SELECT upload_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM upload_lines WHERE line_no <> 1
),
p AS (SELECT upload_name, line_no, regexp_extract_all(',' || t, '{_CSV_FIELD}', 1) AS toks FROM l WHERE t <> ''),
f AS (
  SELECT upload_name, line_no, len(toks) AS n,
    {", ".join(f"{_csv_field(i)} AS {s}" for i, (s, _) in enumerate(_CAMEL))}
  FROM p
),
c AS (
  SELECT *, CASE WHEN n <> 12 THEN 'wrong_field_count'
    WHEN amount IS NULL OR NOT regexp_matches(amount, '{_NUMERIC_TEXT}') THEN 'bad_amount' END AS reject_reason
  FROM f
)
SELECT upload_name, line_no,
  {", ".join(f"CASE WHEN reject_reason IS NULL THEN {('TRY_CAST(amount AS DOUBLE)' if s == 'amount' else s)} END AS {s}" for s, _ in _CAMEL)},
  reject_reason
FROM c"""

_TX_COLS = ", ".join(s for s, _ in _CAMEL)

# Accepted replay records as payments: offset as arrival order, feed time as
# window time, the record key as key.
_REPLAY_TX = f"""replay_tx AS (
  SELECT "offset" AS seq, "timestamp" AS record_ts, key, {_TX_COLS}, "partition"
  FROM ({DECODE_FEED_SQL}) AS d WHERE reject_reason IS NULL
)"""


def _over(source: str, statement: str) -> str:
    """``statement`` with its payments input replaced by CTE ``source``."""
    return statement.replace("FROM payments", f"FROM {source}")


LAND_DECODED_FEED_SQL = f"""WITH {_REPLAY_TX}
SELECT "partition", seq AS "offset", record_ts, key, {_TX_COLS}
FROM replay_tx WHERE ({REASON}) IS NULL"""

PROFILE_FEED_SERVICE_SQL = _last_per_key(
    "WITH " + _REPLAY_TX + ", " + _over("replay_tx", _STREAM_HISTORY[len("WITH "):]), _PROFILE
)

STORE_TRANSACTIONS_SQL = f"""WITH recs AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp",
    CASE WHEN {_is_object('decode(value)')} THEN decode(value) END AS v
  FROM feed_records WHERE topic = 'txn-store'
),
good AS (
  SELECT "partition", "offset", "timestamp",
    {", ".join(f"{(_amount('v')[0] if s == 'amount' else _text('v', s))} AS {s}" for s, _ in _CAMEL)}
  FROM recs
  WHERE v IS NOT NULL AND {_text('v', 'transaction_id')} IS NOT NULL AND NOT {_amount('v')[1]}
),
batch AS (
  SELECT * FROM good
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT {_TX_COLS} FROM stored_txns WHERE transaction_id NOT IN (SELECT transaction_id FROM batch)
UNION ALL
SELECT {_TX_COLS} FROM batch"""

ENRICH_VELOCITY_SQL = f"""WITH f AS ({MODEL_FEATURES_SQL}), a AS ({ACTIVITY_PROFILE_SQL})
SELECT f."offset", f.customer_id, f.trx_1m, f.trx_10m, f.trx_1h, f.trx_3h, f.trx_24h,
  a.last_debit_date, a.last_credit_date, a.last_time_using_credit,
  coalesce(a.trx_count_since_last_credit, 0) AS trx_count_since_last_credit,
  coalesce(a.total_amount, 0.0) AS total_amount
FROM f LEFT JOIN a ON a.customer_id = f.customer_id"""

# The registered run uses half of the greatest seq as its cutoff.
PROFILES_AS_OF_SQL = (
    "SELECT * FROM (WITH cut AS (SELECT * FROM payments WHERE seq <= (SELECT max(seq) // 2 FROM payments)), "
    + _over("cut", CUSTOMER_PROFILES_SQL)[len("WITH "):]
    + ") AS p"
)

AUDIT_TAP_SQL = (
    "SELECT seq, record_ts, key, transaction_id, account_number, customer_id, amount, currency, "
    "payment_method, payment_type, transaction_date, country, city, merchant_name, status FROM payments"
)

READ_PAYMENT_FEED_SQL = """SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
  decode(key) AS key, decode(value) AS value
FROM feed_records WHERE topic IN ('txn-replay', 'txn-store')"""

_INSTANT = (
    "CASE WHEN coalesce(regexp_matches(transaction_date, '" + ISO_DATE_TIME + "'), false) THEN "
    "make_timestamp(epoch_us(TRY_CAST(regexp_extract(transaction_date, "
    "'^(\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}(?::\\d{2}(?:\\.\\d{1,6})?)?)', 1) AS TIMESTAMP)) - 1000000 * ("
    "CASE WHEN regexp_extract(transaction_date, "
    "'^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}(?::\\d{2}(?:\\.\\d+)?)?([+-])', 1) = '-' THEN -1 ELSE 1 END * "
    "coalesce(TRY_CAST(regexp_extract(transaction_date, "
    "'^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}(?::\\d{2}(?:\\.\\d+)?)?[+-](\\d{2}):(\\d{2})', 1) AS BIGINT) * 3600 + "
    "TRY_CAST(regexp_extract(transaction_date, "
    "'^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}(?::\\d{2}(?:\\.\\d+)?)?[+-](\\d{2}):(\\d{2})', 2) AS BIGINT) * 60, 0))) "
    f"ELSE CAST({DATE10} AS TIMESTAMP) END"
)

BACKFILL_PROFILES_FROM_UPLOADS_SQL = (
    f"SELECT * FROM (WITH parsed AS ({READ_CSV_UPLOADS_SQL}), "
    "uploads AS (SELECT row_number() OVER (ORDER BY upload_name, line_no) AS seq, customer_id AS key, "
    f"{_INSTANT} AS record_ts, * EXCLUDE (upload_name, line_no, reject_reason) "
    "FROM parsed WHERE reject_reason IS NULL), "
    + _over("uploads", CUSTOMER_PROFILES_SQL)[len("WITH "):]
    + ") AS p"
)

# Statements of published messages.  Their value column is JSON text, to be
# compared as parsed JSON: layout and name order are free.


def _json_object(pairs: list[tuple[str, str]]) -> str:
    return "json_object(" + ", ".join(f"'{name}', {expr}" for name, expr in pairs) + ")"


_CAMEL_VALUE = _json_object([(c, s) for s, c in _CAMEL])
_SNAKE_VALUE = _json_object([(s, s) for s, _ in _CAMEL])

PUBLISH_TRANSACTIONS_SQL = f"""SELECT seq, key, CAST({_CAMEL_VALUE} AS VARCHAR) AS value
FROM payments WHERE ({REASON}) IS NULL"""

CSV_UPLOAD_INGEST_SQL = f"""SELECT upload_name, line_no, key, CAST({_CAMEL_VALUE} AS VARCHAR) AS value
FROM (SELECT *, customer_id AS key FROM ({READ_CSV_UPLOADS_SQL}) AS p WHERE reject_reason IS NULL) AS u
WHERE ({REASON}) IS NULL"""

HTTP_REQUEST_INGEST_SQL = f"""SELECT request_id, CAST(i AS INTEGER) AS copy, key || CAST(i AS VARCHAR) AS key,
  CAST({_SNAKE_VALUE} AS VARCHAR) AS value
FROM (SELECT *, customer_id AS key FROM ({READ_JSON_REQUESTS_SQL}) AS r WHERE reject_reason IS NULL) AS u,
  range(10) AS t(i)
WHERE ({REASON}) IS NULL"""

_CREDIT_TIME_TEXT = """CASE
  WHEN last_time_using_credit IS NULL THEN NULL
  WHEN second(last_time_using_credit) = 0 AND microsecond(last_time_using_credit) % 1000000 = 0
    THEN strftime(last_time_using_credit, '%Y-%m-%dT%H:%M')
  WHEN microsecond(last_time_using_credit) % 1000000 = 0 THEN strftime(last_time_using_credit, '%Y-%m-%dT%H:%M:%S')
  WHEN microsecond(last_time_using_credit) % 1000 = 0 THEN strftime(last_time_using_credit, '%Y-%m-%dT%H:%M:%S.%g')
  ELSE strftime(last_time_using_credit, '%Y-%m-%dT%H:%M:%S.%f') END"""

PUBLISH_PROFILES_SQL = f"""SELECT customer_id AS key, CAST({_json_object([
    ("clientId", "customer_id"),
    ("trxCountLastMinute", "trx_1m"),
    ("trxCountLast10Minutes", "trx_10m"),
    ("trxCountLastHour", "trx_1h"),
    ("trxCountLast3Hours", "trx_3h"),
    ("trxCountLast24Hours", "trx_24h"),
    ("last_debit_date", "strftime(last_debit_date, '%Y-%m-%d')"),
    ("last_credit_date", "strftime(last_credit_date, '%Y-%m-%d')"),
    ("last_time_using_type", "NULL"),
    ("last_time_using_credit", _CREDIT_TIME_TEXT),
    ("trx_count_since_last_credit", "trx_count_since_last_credit"),
    ("totalTxAmount", "total_amount"),
    ("complete", "trx_1m > 0 AND trx_10m > 0 AND trx_1h > 0 AND trx_3h > 0 AND trx_24h > 0"),
])} AS VARCHAR) AS value
FROM ({CUSTOMER_PROFILES_SQL}) AS p"""

HOT_CUSTOMER_REPORT_SQL = """WITH k AS (
  SELECT CAST(to_timestamp(epoch_us(record_ts) // 86400000000 * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
    key, count(*) AS payments
  FROM payments WHERE key IS NOT NULL GROUP BY 1, 2
),
d AS (SELECT day, sum(payments) AS day_payments FROM k GROUP BY day)
SELECT k.day, k.key AS customer_id, k.payments, CAST(d.day_payments AS BIGINT) AS day_payments,
  k.payments / d.day_payments AS share
FROM k JOIN d USING (day) WHERE k.payments / d.day_payments >= 0.01"""

LATE_PAYMENT_REPORT_SQL = f"""SELECT CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS day, size_seconds,
  count(*) AS payments, count(*) FILTER (WHERE is_late) AS late_payments,
  count(*) FILTER (WHERE is_late) / count(*) AS late_share
FROM ({DROP_LATE_SQL}) AS f GROUP BY 1, 2"""

STREAM_PROFILE_UPDATES_LOG_SQL = _STREAM_HISTORY
