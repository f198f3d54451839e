"""Column names, schemas and constants shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve transaction fields in CSV column order (snake_case names).
TX_FIELDS = [
    "transaction_id",
    "account_number",
    "customer_id",
    "amount",
    "currency",
    "payment_method",
    "payment_type",
    "transaction_date",
    "country",
    "city",
    "merchant_name",
    "status",
]

# camelCase spelling of the same twelve fields, in the same order, as the
# CSV ingest and the profilers write them.
TX_CAMEL = [
    "transactionId",
    "accountNumber",
    "customerId",
    "amount",
    "currency",
    "paymentMethod",
    "paymentType",
    "transactionDate",
    "country",
    "city",
    "merchantName",
    "status",
]

SNAKE_TO_CAMEL = dict(zip(TX_FIELDS, TX_CAMEL))

TX_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DoubleType() if name == "amount" else T.StringType())
        for name in TX_FIELDS
    ]
)

# Envelope columns every transaction frame carries next to the payload.
KEY, RECORD_TS, SEQ = "key", "record_ts", "seq"

# Window sizes of the five velocity counts: (profile column, label, seconds).
HORIZONS = [
    ("trx_1m", "1m", 60),
    ("trx_10m", "10m", 600),
    ("trx_1h", "1h", 3600),
    ("trx_3h", "3h", 10800),
    ("trx_24h", "24h", 86400),
]
COUNT_COLS = [h[0] for h in HORIZONS]
SIZES = [h[2] for h in HORIZONS]

# A window of any size accepts events until its start plus this grace
# horizon: the default grace max(24 h - size, 0) added to the size.
LATE_HORIZON_SECONDS = 86400

ACTIVITY_COLS = [
    "last_debit_date",
    "last_credit_date",
    "last_time_using_credit",
    "trx_count_since_last_credit",
    "total_amount",
]

PROFILE_COLS = ["customer_id", *COUNT_COLS, *ACTIVITY_COLS]

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        *[T.StructField(c, T.LongType()) for c in COUNT_COLS],
        T.StructField("last_debit_date", T.DateType()),
        T.StructField("last_credit_date", T.DateType()),
        T.StructField("last_time_using_credit", T.TimestampNTZType()),
        T.StructField("trx_count_since_last_credit", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)

# Field names of the published profile message, in profile column order.
PROFILE_MESSAGE_NAMES = {
    "customer_id": "clientId",
    "trx_1m": "trxCountLastMinute",
    "trx_10m": "trxCountLast10Minutes",
    "trx_1h": "trxCountLastHour",
    "trx_3h": "trxCountLast3Hours",
    "trx_24h": "trxCountLast24Hours",
    "last_debit_date": "last_debit_date",
    "last_credit_date": "last_credit_date",
    "last_time_using_credit": "last_time_using_credit",
    "trx_count_since_last_credit": "trx_count_since_last_credit",
    "total_amount": "totalTxAmount",
}

# Exact money arithmetic: amounts are summed as decimals with ten places and
# returned as double.  A sum of sums still fits a decimal column.
MONEY = T.DecimalType(27, 10)
MONEY_TOTAL = T.DecimalType(37, 10)
