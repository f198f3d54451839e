"""The jobs, one per query.

Each job takes a session and the folder holding the input tables, runs the
work on Spark, writes the tables and side outputs its step list calls for
(quarantine, audit, published messages, new store versions) into a fresh
folder under the cluster's shared folder (``spark.checkpoint.dir``), and
returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.dates import instant
from cardpulse.operators import activity as act
from cardpulse.operators import assemble as asm
from cardpulse.operators import drift
from cardpulse.operators import feature_sets as fs
from cardpulse.operators import monitoring as mon
from cardpulse.operators import precedents
from cardpulse.operators import scoring as sc
from cardpulse.operators import store as st
from cardpulse.operators import windows as win
from cardpulse.operators.history import coalesce_updates
from cardpulse.operators.history import latest_profiles as compact_latest
from cardpulse.operators.history import profile_history as _history
from cardpulse.operators.cases import alert_cases
from cardpulse.operators.ingest import check_requests, check_uploads, fan_out
from cardpulse.operators.limits import enforce_limit
from cardpulse.operators.learning import fit_legit_model, fraud_probability
from cardpulse.operators.skew import PART_ROWS, deal
from cardpulse.operators.snapshot import profile_snapshot
from cardpulse.operators.validate import classify_methods as _classify
from cardpulse.operators.validate import reasons, validate_transactions as _validate, with_reject_reason
from cardpulse.schemas import ACTIVITY_COLS, COUNT_COLS, HORIZONS, TX_FIELDS
from cardpulse.session import ensure_session_conf, run_folder
from cardpulse.sources import feeds, sinks
from cardpulse.sources.profile_feed import decode_profiles
from cardpulse.sources.requests import decode_requests, string_customer_id
from cardpulse.sources.tables import read_table
from cardpulse.sources.uploads import parse_upload_lines, read_upload_files
from cardpulse.streaming import jobs as sj
from cardpulse.streaming.ingest import published, start_request_ingest, start_upload_ingest
from cardpulse.streaming.profiler import current_profiles, last_updates

PAYMENT_COLS = ["seq", "record_ts", "key", *TX_FIELDS]
FOLDED_COLS = ["seq", "record_ts", "key", "payment_method", "transaction_date", "amount"]
TRAIN_UNTIL = "2025-03-22 00:00:00"


# ---------------------------------------------------------------- helpers


def _payments(spark: SparkSession, folder: str) -> DataFrame:
    ensure_session_conf(spark)
    return read_table(spark, folder, "payments").select(*PAYMENT_COLS)


def _accepted_and_quarantine(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Accepted payments; rejected ones are written to ``out/quarantine``."""
    acc, rej = _validate(_payments(spark, folder))
    rej.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return acc


def _written(
    spark: SparkSession, df: DataFrame, path: str, key: list[str] | None = None, clustered: bool = False
) -> DataFrame:
    """Write ``df`` as a table and return the table."""
    sinks.write_table(df, path, key, clustered)
    return spark.read.parquet(path)


# ------------------------------------------------------ checks and labels


def validate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Reject reason of every payment; rejected rows go to quarantine."""
    out = run_folder(spark, "validate_transactions")
    tagged = with_reject_reason(_payments(spark, folder))
    tagged.filter(F.col("reject_reason").isNotNull()).write.parquet(f"{out}/quarantine")
    return reasons(_payments(spark, folder))


def classify_methods(spark: SparkSession, folder: str) -> DataFrame:
    return _classify(_payments(spark, folder))


def hot_customer_report(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least 1 % of a day's payments."""
    return mon.hot_customer_report(_payments(spark, folder), min_share)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    tagged = with_reject_reason(_payments(spark, folder))
    return mon.quarantine_summary(tagged.filter(F.col("reject_reason").isNotNull()))


# ------------------------------------------------------ activity and spend


def customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    return act.customer_totals(_payments(spark, folder))


def activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    acc, _ = _validate(_payments(spark, folder))
    return act.activity_profile(acc)


def last_debit(spark: SparkSession, folder: str) -> DataFrame:
    acc, _ = _validate(_payments(spark, folder))
    return act.last_debit(acc)


def last_credit(spark: SparkSession, folder: str) -> DataFrame:
    acc, _ = _validate(_payments(spark, folder))
    return act.last_credit(acc)


def since_last_credit(spark: SparkSession, folder: str) -> DataFrame:
    acc, _ = _validate(_payments(spark, folder))
    return act.since_last_credit(acc)


# ------------------------------------------------------------ window counts


def tumbling_counts(spark: SparkSession, folder: str) -> DataFrame:
    acc, _ = _validate(_payments(spark, folder))
    return win.tumbling_counts(acc)


def latest_window_count(spark: SparkSession, folder: str) -> DataFrame:
    acc, _ = _validate(_payments(spark, folder))
    return win.latest_window_count(acc)


def drop_late(spark: SparkSession, folder: str) -> DataFrame:
    """Late flags per row and size; late rows are written as a side output."""
    out = run_folder(spark, "drop_late")
    acc, _ = _validate(_payments(spark, folder))
    flags = _written(spark, win.drop_late(acc), f"{out}/flags")
    _, late = win.split_late(flags)
    late.write.parquet(f"{out}/late")
    return flags


def late_payment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late payments per day and window size under the late-data rule."""
    acc, _ = _validate(_payments(spark, folder))
    return win.late_payment_report(win.drop_late(acc))


def merge_horizons(spark: SparkSession, folder: str) -> DataFrame:
    acc, _ = _validate(_payments(spark, folder))
    return asm.merge_horizons(win.tumbling_counts(acc))


def _latest_counts_table(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """latest_window_count written once (one row per key and size), so the
    per-size snapshots read a small table instead of recomputing it."""
    acc, _ = _validate(_payments(spark, folder))
    return _written(spark, win.latest_window_count(acc), f"{out}/latest_counts")


def join_horizons(spark: SparkSession, folder: str) -> DataFrame:
    """The five per-size snapshots joined on the key."""
    out = run_folder(spark, "join_horizons")
    return asm.join_horizons(asm.split_latest_counts(_latest_counts_table(spark, folder, out)))


def customer_profiles_v1(spark: SparkSession, folder: str) -> DataFrame:
    """The first profiler's message: the profile without the total, keyed by
    the record key.  Its values equal the snapshot's, so the fused snapshot
    plan computes it; the join route (:func:`join_horizons` with
    :func:`cardpulse.operators.assemble.join_activity`) gives the same rows."""
    acc, _ = _validate(_payments(spark, folder))
    prof = profile_snapshot(acc)
    return prof.select(F.col("customer_id").alias("key"), *[c for c in prof.columns if c not in ("customer_id", "total_amount")])


def customer_profiles_v1_joined(spark: SparkSession, folder: str) -> DataFrame:
    """customer_profiles_v1 by the join route: latest counts per size joined
    on the key, then inner-joined with the card activity."""
    out = run_folder(spark, "customer_profiles_v1_joined")
    acc, _ = _validate(_payments(spark, folder))
    velocity = asm.join_horizons(asm.split_latest_counts(_latest_counts_table(spark, folder, out)))
    return asm.join_activity(velocity, act.activity_profile(acc))


def pivot_horizons(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled count updates of every row, plus an unknown '7d' label per
    key, pivoted into velocity rows."""
    acc, _ = _validate(_payments(spark, folder))
    hist = _history(acc).select("seq", "customer_id", *COUNT_COLS)
    updates = hist.select(
        F.col("customer_id").alias("key"),
        "seq",
        F.explode(
            F.array(*[F.struct(F.lit(label).alias("horizon"), F.col(c).alias("n")) for c, label, _ in HORIZONS])
        ).alias("u"),
    ).select("key", "u.horizon", "u.n", "seq")
    unknown = hist.groupBy(F.col("customer_id").alias("key")).agg(
        F.lit("7d").alias("horizon"), F.lit(99).cast("long").alias("n"), (F.max("seq") + 1).alias("seq")
    )
    return asm.pivot_horizons(updates.unionByName(unknown))


# ---------------------------------------------------------------- profiles


def customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Current profile per customer, written as a table keyed by customer."""
    out = run_folder(spark, "customer_profiles")
    acc = _accepted_and_quarantine(spark, folder, out)
    return _written(spark, profile_snapshot(acc), f"{out}/profiles", ["customer_id"], clustered=True)


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Profile as of every accepted payment, written as a table in the order of seq."""
    out = run_folder(spark, "profile_history")
    acc = _accepted_and_quarantine(spark, folder, out)
    return _written(spark, _history(acc).repartitionByRange("seq").sortWithinPartitions("seq"), f"{out}/history")


def running_total(spark: SparkSession, folder: str) -> DataFrame:
    acc, _ = _validate(_payments(spark, folder))
    return _history(acc).select("seq", "customer_id", "total_amount")


def running_activity(spark: SparkSession, folder: str) -> DataFrame:
    acc, _ = _validate(_payments(spark, folder))
    return _history(acc).select(
        "seq", "customer_id", "last_debit_date", "last_credit_date", "last_time_using_credit",
        "trx_count_since_last_credit",
    )


def running_velocity(spark: SparkSession, folder: str) -> DataFrame:
    acc, _ = _validate(_payments(spark, folder))
    return _history(acc).select("seq", "customer_id", *COUNT_COLS)


def latest_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """History compacted to each key's last update."""
    acc, _ = _validate(_payments(spark, folder))
    return compact_latest(_history(acc))


def coalesced_profile_updates(spark: SparkSession, folder: str, interval_seconds: int = 1) -> DataFrame:
    """History rows collapsed to the last per key and flush interval."""
    acc, _ = _validate(_payments(spark, folder))
    return coalesce_updates(_history(acc), interval_seconds)


def profiles_as_of(spark: SparkSession, folder: str, cutoff: int | None = None) -> DataFrame:
    """Profiles over accepted payments with seq at most ``cutoff`` (default:
    half of the greatest seq)."""
    acc, _ = _validate(_payments(spark, folder))
    if cutoff is None:
        top = _payments(spark, folder).agg(F.max("seq")).first()[0]
        cutoff = int(top or 0) // 2
    return profile_snapshot(acc.filter(F.col("seq") <= F.lit(cutoff)))


def approx_profile_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    acc, _ = _validate(_payments(spark, folder))
    return mon.approx_quantiles(
        profile_snapshot(acc), ["trx_1h", "trx_24h", "total_amount"], [0.5, 0.9, 0.99, 0.999]
    )


# ----------------------------------------------------------------- scoring


def score_transactions(spark: SparkSession, folder: str, model=None) -> DataFrame:
    """Every accepted payment profiled as it arrives and scored by ``model``
    (default: the STAND-IN velocity rule, not a trained model)."""
    out = run_folder(spark, "score_transactions")
    acc = _accepted_and_quarantine(spark, folder, out)
    # The history reads its payments again for each thing it has to know about busy customers,
    # so they are checked once and kept, with the few columns that it folds.
    acc = _written(spark, acc.select(*FOLDED_COLS), f"{out}/accepted")
    feats = _history(acc).select("seq", "customer_id", *COUNT_COLS)
    label = sc.STAND_IN_MODEL if model is None else f"user model: {type(model).__name__}"
    spark.createDataFrame([(label,)], "model string").write.json(f"{out}/model")
    return sc.score(feats, model if model is not None else sc.stand_in_rule())


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each day's window counts lie from those that the fraud model learned
    from, to decide when to train it again."""
    acc, _ = _validate(_payments(spark, folder))
    return drift.feature_drift(_history(acc), TRAIN_UNTIL)


def fraud_alert_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Payments that the stand-in rule finds not legitimate, grouped into cases of
    one customer that lie more than an hour apart, for investigators."""
    acc, _ = _validate(_payments(spark, folder))
    scored = sc.score(_history(acc, extra=("amount",)), sc.stand_in_rule())
    return alert_cases(scored.filter("NOT is_transaction_legit").withColumnRenamed("customer_id", "key"))


def enforce_spending_limit(spark: SparkSession, folder: str, limit: float = 2000.0) -> DataFrame:
    """Decline the payments that would take a customer's total spend over ``limit``."""
    acc, _ = _validate(_payments(spark, folder))
    return enforce_limit(acc, limit)


def _with_outcome(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows with the ``actual`` outcome of their transaction_id, null if it has
    none.  Rows without an id get a join key of their own, or all of them would
    meet in one task."""
    own = F.coalesce("transaction_id", F.concat(F.lit("\0"), F.col("seq").cast("string")))
    outcomes = labels.select(F.col("transaction_id").alias("_id"), "actual")
    return rows.withColumn("_key", own).join(outcomes, F.col("_key") == F.col("_id"), "left").drop("_key", "_id")


def evaluate_scoring_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of the stand-in rule against resolved dispute outcomes."""
    acc, _ = _validate(_payments(spark, folder))
    scored = sc.score(
        _history(acc, extra=("transaction_id",)).select("seq", "transaction_id", *COUNT_COLS),
        sc.stand_in_rule(),
        keep=["seq", "transaction_id"],
    )
    labels = sc.dispute_labels(read_table(spark, folder, "disputes"))
    labelled = _with_outcome(scored, labels).withColumn(
        "actual", F.coalesce("actual", F.lit("unlabelled"))
    )
    return labelled.groupBy("is_transaction_legit", "actual").agg(F.count(F.lit(1)).alias("payments"))


def disputed_payment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    acc, _ = _validate(_payments(spark, folder))
    hist = _history(acc, extra=("transaction_id",))
    disputes = read_table(spark, folder, "disputes").select("dispute_id", "transaction_id", "is_fraud")
    joined = disputes.join(hist, "transaction_id", "inner")
    return joined.select(
        "dispute_id", "seq", "customer_id", *COUNT_COLS, "trx_count_since_last_credit", "total_amount", "is_fraud"
    )


def dispute_rate_by_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Share of fraud among disputed payments per band of the minute's and the
    day's count at payment time, to choose a rule's limits from data.

    A transaction's outcome is fraud if any of its disputes is, legit if all
    are resolved otherwise, else open.
    """
    acc, _ = _validate(_payments(spark, folder))
    fraud = F.col("is_fraud")
    outcomes = read_table(spark, folder, "disputes").groupBy("transaction_id").agg(
        F.when(F.max(F.coalesce(fraud, F.lit(False))), "fraud")
        .when(F.count("*") == F.count(fraud), "legit").otherwise("open").alias("outcome")
    )
    disputed = _history(acc, extra=("transaction_id",)).select("transaction_id", "trx_1m", "trx_24h").join(
        outcomes, "transaction_id"
    )
    # Bands double: the greatest power of two up to the count, from its binary digits.
    band = F.expr("shiftleft(1L, length(bin(trx_24h)) - 1)")
    resolved, frauds = F.count_if(F.col("outcome") != "open"), F.count_if(F.col("outcome") == "fraud")
    return disputed.groupBy("trx_1m", band.alias("trx_24h_from")).agg(
        F.count("*").alias("disputed_payments"), resolved.alias("resolved_payments"), frauds.alias("fraud_payments"),
        F.when(resolved > 0, frauds / resolved).alias("fraud_share"),
    )


def differing_transactions(written: DataFrame, stored: DataFrame) -> DataFrame:
    """Transactions of ``written`` that ``stored`` lacks or holds otherwise."""
    fields = F.struct(*TX_FIELDS)
    both = written.select("transaction_id", fields.alias("w")).join(
        stored.select("transaction_id", fields.alias("s")), "transaction_id", "left"
    )
    differing = F.filter(
        F.array(*[F.when(~F.col(f"w.{f}").eqNullSafe(F.col(f"s.{f}")), F.lit(f)) for f in TX_FIELDS]), lambda f: f.isNotNull()
    )
    missing = F.col("s").isNull()
    return both.select(
        "transaction_id", F.when(missing, "missing").otherwise("different").alias("state"),
        F.when(~missing, differing).alias("differing_fields"),
    ).filter("state = 'missing' OR size(differing_fields) > 0")


def reconcile_store(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of the store table against the last write of each id on the store
    topic: ids that the table lacks or holds with other values."""
    good = feeds.decode_store(read_table(spark, folder, "feed_records")).filter("reject_reason IS NULL")
    written = st.latest_per_id(good, ["timestamp", "partition", "offset"])
    return differing_transactions(written, read_table(spark, folder, "stored_txns"))


def live_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every accepted record of the replay topic, profiled and
    scored as it arrives with the stand-in rule."""
    out = run_folder(spark, "live_scoring")
    schema = read_table(spark, folder, "feed_records").schema
    src = sj.file_stream(spark, f"{folder.rstrip('/')}/feed_records.parquet", schema)
    sj.await_all(sj.start_live_scoring(src, sc.stand_in_rule(), f"{out}/out", f"{out}/checkpoint"))
    return sj.read_verdicts(spark, f"{out}/out")


def train_legit_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on payments before the final week, store the model, score the
    final week's payments."""
    out = run_folder(spark, "train_legit_model")
    acc, _ = _validate(_payments(spark, folder))
    hist = _history(acc, extra=("transaction_id",)).select(
        "seq", "customer_id", "record_ts", "transaction_id", *COUNT_COLS
    )
    labels = sc.dispute_labels(read_table(spark, folder, "disputes"))
    rows = _with_outcome(hist, labels).withColumn(
        "actual", F.coalesce("actual", F.lit("legit"))
    )
    cut = F.lit(TRAIN_UNTIL).cast("timestamp")
    train = rows.filter((F.col("record_ts") < cut) & (F.col("actual") != "unlabelled")).withColumn(
        "label", (F.col("actual") == "fraud").cast("double")
    )
    model = fit_legit_model(train)
    model.write().save(f"{out}/model")
    scored = fraud_probability(model, rows.filter(F.col("record_ts") >= cut))
    return scored.select(
        "seq",
        "customer_id",
        "fraud_probability",
        (F.col("fraud_probability") < 0.5).alias("is_transaction_legit"),
    )


def payment_novelty(spark: SparkSession, folder: str) -> DataFrame:
    """How unusual each payment is for its customer: how often merchant, country and
    an amount this large occurred before."""
    acc, _ = _validate(_payments(spark, folder))
    return precedents.payment_novelty(acc)


def prior_disputes(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier payments at each payment's merchant and by its customer, and how many
    of them were disputed by then."""
    acc, _ = _validate(_payments(spark, folder))
    return precedents.prior_disputes(acc, read_table(spark, folder, "disputes"))


def compare_feature_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud probability of the final week's payments under models that see different
    fields.  Stores each model and a table of the areas under their ROC curves."""
    out = run_folder(spark, "compare_feature_sets")
    acc, _ = _validate(_payments(spark, folder))
    fields = ("transaction_id", "amount", "transaction_date", *fs.FEATURE_SETS["payment"].texts)
    rows = _with_outcome(_history(acc, extra=fields), sc.dispute_labels(read_table(spark, folder, "disputes")))
    actual = F.coalesce("actual", F.lit("legit"))
    label = F.when(actual != "unlabelled", (actual == "fraud").cast("double"))
    rows, recent = fs.with_model_inputs(rows.withColumn("label", label)), precedents.recent_payments(acc).drop("customer_id")
    many = acc.count()
    if many > 2 * PART_ROWS:
        # Dealt alike, by the number of payments, so that the join sorts no large part.
        rows, recent = deal(rows, many, "seq"), deal(recent, many, "seq")
    rows = rows.join(recent, "seq")
    rows = _written(spark, rows, f"{out}/inputs")
    cut = F.lit(TRAIN_UNTIL).cast("timestamp")
    train, week = rows.filter((F.col("record_ts") < cut) & F.col("label").isNotNull()), rows.filter(F.col("record_ts") >= cut)
    for name, chosen in fs.FEATURE_SETS.items():
        model = fs.fit(train, chosen)
        model.write().save(f"{out}/models/{name}")
        fs.predict(model, week, name).write.mode("append").parquet(f"{out}/scored")
    scored = spark.read.parquet(f"{out}/scored")
    fs.area_under_curve(scored).write.parquet(f"{out}/areas")
    return scored.drop("label")


# ---------------------------------------------------- publishing and store


def publish_profiles(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "publish_profiles")
    acc, _ = _validate(_payments(spark, folder))
    msgs = sinks.publish_profiles(profile_snapshot(acc))
    sinks.write_keyed(msgs, f"{out}/profile-updates", [])
    return spark.read.schema("key string, value string").json(f"{out}/profile-updates")


def publish_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """camelCase JSON per accepted payment, each key's records in one
    partition in seq order; rejected rows to quarantine."""
    out = run_folder(spark, "publish_transactions")
    acc = _accepted_and_quarantine(spark, folder, out)
    msgs = sinks.publish_transactions(acc)
    sinks.write_keyed(msgs, f"{out}/transactions", ["seq"])
    return spark.read.schema("seq long, key string, value string").json(f"{out}/transactions")


def audit_tap(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "audit_tap")
    return sinks.audit_tap(_payments(spark, folder), f"{out}/audit")


def upsert_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge payments into the store table."""
    out = run_folder(spark, "upsert_transactions")
    stored = read_table(spark, folder, "stored_txns")
    st.upsert(st.store_table(spark, f"{out}/store"), stored, _payments(spark, folder), ["seq"])
    return st.read_store(spark, f"{out}/store")


def store_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The store service: consume the store topic from the earliest offset
    with a resumable stream and upsert each batch into the store table as a
    new version; rejected records go to quarantine."""
    out = run_folder(spark, "store_transactions")
    schema = read_table(spark, folder, "feed_records").schema
    src = sj.file_stream(spark, f"{folder.rstrip('/')}/feed_records.parquet", schema)
    initial = f"{folder.rstrip('/')}/stored_txns.parquet"
    sj.await_all([sj.start_store_consumer(src, f"{out}/out", f"{out}/checkpoint", initial)])
    return st.read_store(spark, f"{out}/out/store")


def store_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """What the store said about each transaction at any moment, for auditors; a
    table of its own.  Rejected records go to quarantine."""
    out = run_folder(spark, "store_version_history")
    decoded = feeds.decode_store(read_table(spark, folder, "feed_records"))
    decoded.filter("reject_reason IS NOT NULL").write.parquet(f"{out}/quarantine")
    writes = decoded.filter("reject_reason IS NULL")
    versions = st.version_history(read_table(spark, folder, "stored_txns"), writes, sj.RECORD_ORDER)
    return _written(spark, versions, f"{out}/versions")


# ------------------------------------------------------------------ feeds


def read_payment_feed(
    spark: SparkSession, folder: str, start: str = "earliest", progress: str | None = None
) -> DataFrame:
    """The records of both transaction topics that no earlier run returned.

    What was returned is remembered under ``progress`` (a new folder unless
    given), so a run continues where the last one stopped.  The first run begins
    with the oldest record, or with ``start='latest'`` after the newest.
    """
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    out = run_folder(spark, "read_payment_feed")
    handled = feeds.feed_ledger(spark, progress or f"{out}/handled")
    archive = read_table(spark, folder, "feed_records")
    if start == "latest" and handled.table.is_new():
        handled.commit(archive)
    result = _written(
        spark, feeds.read_feed(archive, [feeds.REPLAY_TOPIC, feeds.STORE_TOPIC], handled), f"{out}/records"
    )
    handled.commit(result)
    return result


def decode_feed(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "decode_feed")
    decoded = feeds.decode_replay(read_table(spark, folder, "feed_records"))
    decoded.filter(F.col("reject_reason").isNotNull()).write.parquet(f"{out}/quarantine")
    return decoded.drop("raw_value")


def normalize_dialects(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.normalize_dialects(read_table(spark, folder, "feed_records"))


def land_decoded_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted replay records landed as a typed table by the streaming
    landing job; decoding and validation rejects go to a quarantine table."""
    out = run_folder(spark, "land_decoded_feed")
    schema = read_table(spark, folder, "feed_records").schema
    src = sj.file_stream(spark, f"{folder.rstrip('/')}/feed_records.parquet", schema)
    sj.await_all([sj.start_landing(src, f"{out}/out", f"{out}/checkpoint")])
    return sj.read_landed(spark, f"{out}/out")


def feed_throughput(spark: SparkSession, folder: str) -> DataFrame:
    recs = read_table(spark, folder, "feed_records").unionByName(read_table(spark, folder, "profile_messages"))
    return mon.feed_throughput(recs)


def approx_feed_customers(spark: SparkSession, folder: str) -> DataFrame:
    recs = read_table(spark, folder, "feed_records").unionByName(read_table(spark, folder, "profile_messages"))
    return mon.approx_feed_customers(recs)


# ------------------------------------------------------------ profile topic


def read_profile_feed(spark: SparkSession, folder: str) -> DataFrame:
    return decode_profiles(read_table(spark, folder, "profile_messages"))


def complete_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return asm.complete_profiles(read_profile_feed(spark, folder))


def model_features(spark: SparkSession, folder: str) -> DataFrame:
    return asm.model_features(read_profile_feed(spark, folder))


def score_features(spark: SparkSession, folder: str, model=None) -> DataFrame:
    feats = model_features(spark, folder)
    return sc.score(feats, model if model is not None else sc.stand_in_rule(), keep=["offset", "customer_id"])


def score_profile_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The scorer service: every profile on the topic, from the earliest
    offset, scored with the stand-in rule by a resumable stream."""
    out = run_folder(spark, "score_profile_feed")
    schema = read_table(spark, folder, "profile_messages").schema
    src = sj.file_stream(spark, f"{folder.rstrip('/')}/profile_messages.parquet", schema)
    sj.await_all([sj.start_scorer(src, f"{out}/out", f"{out}/checkpoint", sc.stand_in_rule())])
    return spark.read.parquet(f"{out}/out/verdicts").drop("batch")


def first_profiles(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    return sc.first_profiles(model_features(spark, folder), n)


def enrich_velocity(spark: SparkSession, folder: str) -> DataFrame:
    acc, _ = _validate(_payments(spark, folder))
    return asm.enrich_velocity(model_features(spark, folder), act.activity_profile(acc))


# ------------------------------------------------------------------ ingest


def read_csv_uploads(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "read_csv_uploads")
    parsed = parse_upload_lines(read_table(spark, folder, "upload_lines"), keep_line=True)
    parsed.filter(F.col("reject_reason").isNotNull()).select(
        "upload_name", "line_no", "line", "reject_reason"
    ).write.parquet(f"{out}/quarantine")
    return parsed.drop("line")


def _checked_uploads(spark: SparkSession, folder: str, out: str, lines: DataFrame | None = None) -> DataFrame:
    """Upload lines (the folder's upload_lines table unless ``lines`` is
    given) parsed and checked once into a table; rejected lines are written
    to quarantine and accepted ones returned."""
    lines = lines if lines is not None else read_table(spark, folder, "upload_lines")
    checked = _written(spark, check_uploads(lines), f"{out}/checked")
    checked.filter(F.col("reject_reason").isNotNull()).write.parquet(f"{out}/quarantine")
    return checked.filter(F.col("reject_reason").isNull()).drop("reject_reason", "line")


def csv_upload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted upload lines published as camelCase JSON keyed by customer,
    each key's records in file order."""
    out = run_folder(spark, "csv_upload_ingest")
    good = _checked_uploads(spark, folder, out)
    msgs = good.select("upload_name", "line_no", "key", sinks.transaction_json(camel=True).alias("value"))
    sinks.write_keyed(msgs, f"{out}/transactions", ["upload_name", "line_no"])
    return spark.read.schema("upload_name string, line_no long, key string, value string").json(
        f"{out}/transactions"
    )


def _backfill(good: DataFrame) -> DataFrame:
    """Profiles of accepted upload rows in file order (upload_name, then
    line_no), window time from each transaction's own date."""
    names = good.select("upload_name").distinct().orderBy("upload_name")
    index = names.rdd.zipWithIndex().map(lambda r: (r[0][0], r[1])).toDF("upload_name string, file_index long")
    ordered = good.join(index, "upload_name").withColumn(
        "seq", F.col("file_index") * F.lit(1 << 31) + F.col("line_no")
    ).withColumn("record_ts", instant("transaction_date"))
    return profile_snapshot(ordered)


def backfill_profiles_from_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles rebuilt from the landed upload lines of ``folder``."""
    out = run_folder(spark, "backfill_profiles_from_uploads")
    return _backfill(_checked_uploads(spark, folder, out))


def backfill_profiles_from_files(spark: SparkSession, landing: str) -> DataFrame:
    """Profiles rebuilt from the CSV files of a landing folder."""
    out = run_folder(spark, "backfill_profiles_from_files")
    lines = read_upload_files(spark, landing)
    return _backfill(_checked_uploads(spark, landing, out, lines))


def read_json_requests(spark: SparkSession, folder: str) -> DataFrame:
    return decode_requests(read_table(spark, folder, "api_requests"))


def fan_out_requests(spark: SparkSession, folder: str, copies: int = 10) -> DataFrame:
    reqs = read_table(spark, folder, "api_requests").select(
        "request_id", string_customer_id(F.col("body")).alias("customer_id")
    ).filter(F.col("customer_id").isNotNull())
    return fan_out(reqs, copies).select("request_id", "copy", "key", "customer_id")


def http_request_ingest(spark: SparkSession, folder: str, copies: int = 10) -> DataFrame:
    """Accepted request bodies published ten times under customer_id + 0..9;
    rejected requests to quarantine with their reason."""
    out = run_folder(spark, "http_request_ingest")
    checked = check_requests(read_table(spark, folder, "api_requests"))
    checked.filter(F.col("reject_reason").isNotNull()).write.parquet(f"{out}/quarantine")
    good = checked.filter(F.col("reject_reason").isNull())
    msgs = fan_out(good.drop("key"), copies).select(
        "request_id", "copy", "key", sinks.transaction_json(camel=False).alias("value")
    )
    sinks.write_keyed(msgs, f"{out}/transactions", ["request_id"])
    return spark.read.schema("request_id long, copy int, key string, value string").json(f"{out}/transactions")


def incremental_ingest(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    """Publish the upload lines and requests that landed since the last run.

    Runs with the same ``progress`` folder (a new one unless given) continue each
    other.  Returns everything published so far.
    """
    out = progress or run_folder(spark, "incremental_ingest")
    queries = []
    for table, begin in (("upload_lines", start_upload_ingest), ("api_requests", start_request_ingest)):
        schema = read_table(spark, folder, table).schema
        landed = sj.file_stream(spark, f"{folder.rstrip('/')}/{table}.parquet", schema)
        queries.append(begin(landed, f"{out}/{table}", f"{out}/checkpoint/{table}"))
    sj.await_all(queries)
    return published(spark, f"{out}/upload_lines", f"{out}/api_requests")


# --------------------------------------------------------------- streaming


def _run_payment_stream(spark: SparkSession, folder: str, name: str, every: bool = False) -> str:
    """Profile the payments table as a stream and return the output folder."""
    out = run_folder(spark, name)
    schema = _payments(spark, folder).schema
    src = sj.file_stream(spark, f"{folder.rstrip('/')}/payments.parquet", schema)
    sj.await_all(sj.start_profiler(src, f"{out}/out", f"{out}/checkpoint", every=every))
    return f"{out}/out"


def stream_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return current_profiles(spark, _run_payment_stream(spark, folder, "stream_profiles"))


def stream_profile_updates_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every update the continuous profiler emits, one per accepted payment
    (late-data rule included), for replaying what the scorer saw."""
    updates = last_updates(spark, _run_payment_stream(spark, folder, "stream_profile_updates_log", every=True))
    return updates.select("seq", "record_ts", F.col("key").alias("customer_id"), *COUNT_COLS, *ACTIVITY_COLS)


def stream_activity(spark: SparkSession, folder: str) -> DataFrame:
    out = _run_payment_stream(spark, folder, "stream_activity")
    return current_profiles(spark, out).select("customer_id", *ACTIVITY_COLS)


def stream_velocity(spark: SparkSession, folder: str) -> DataFrame:
    out = _run_payment_stream(spark, folder, "stream_velocity")
    return current_profiles(spark, out).select("customer_id", *COUNT_COLS)


def stream_tumbling_counts(spark: SparkSession, folder: str) -> DataFrame:
    out = _run_payment_stream(spark, folder, "stream_tumbling_counts", every=True)
    updates = last_updates(spark, out)
    sj.stream_late_rows(updates).write.parquet(f"{out}/late")
    return sj.stream_window_counts(updates)


def profile_feed_service(spark: SparkSession, folder: str) -> DataFrame:
    """The profiler over the replay topic: decode, quarantine, fold with the
    late-data rule and publish every update as keyed JSON."""
    out = run_folder(spark, "profile_feed_service")
    schema = read_table(spark, folder, "feed_records").schema
    src = sj.file_stream(spark, f"{folder.rstrip('/')}/feed_records.parquet", schema)
    sj.await_all(sj.start_feed_profiler(src, f"{out}/out", f"{out}/checkpoint"))
    return current_profiles(spark, f"{out}/out")
