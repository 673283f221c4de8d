"""Alert decisions with deduplication and cooldown, alert records and alert views.

Decision rules, per city in (ts, seq) order; the first match wins:
  1. aqi < recovery_aqi after a HIGH_RISK or SEVERE reading -> RECOVERY (never suppressed)
  2. anomaly -> ANOMALY            (only when the gate is open)
  3. aqi > escalation_aqi -> ESCALATION   (gate)
  4. aqi > update_aqi and deviation > update_deviation -> UPDATE   (gate)
The gate is open when the city has emitted nothing yet, when the reading's fingerprint
(risk, rounded deviation, trend, anomaly) differs from the last emitted alert's (unless
`alert_on_change` is off), or when the cooldown has passed since that alert.

Batch plan. Only candidate readings (any rule matches, gate ignored) can change the
state, and after every candidate the remembered fingerprint equals that candidate's.
So a candidate surely emits when it is the city's first, when its fingerprint differs
from the previous candidate's, when it is a recovery, or when it is at least a cooldown
after the previous candidate. Such a candidate starts a run; inside a run the
fingerprint is constant and consecutive candidates are less than a cooldown apart, and
emission is the greedy cooldown chain over the run's times. Runs are found with windows over
(city, time bucket) partitions, and their chains are followed bucket by bucket in parallel: where a run
starts, at once; in its later buckets, first for every time at which the next alert may be due, then,
once a scan over those small tables has told which one holds, for that one alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityair.functions import scoring as S
from cityair.functions.rounding import half_up
from cityair.operators.ordering import positions, top_k_per_key
from cityair.operators.sequence import BUCKET_US, drop_halo, keyed_window, with_halo
from cityair.settings import DEFAULT, Settings
from cityair.sinks.scratch import save_table

ALERT_COLUMNS = [
    "id", "msg_seq", "city", "recorded_at", "risk_level", "message", "aqi", "city_health_score",
    "primary_driver", "alert_type", "alert_state",
]
_PAYLOAD = ["aqi", "city_health_score", "primary_driver", "alert_message", "city"]


def fingerprint(risk, deviation, trend, anomaly):
    rounded = half_up(F.coalesce(deviation, F.lit(0.0)), 0).cast("bigint")
    return F.concat_ws("|", risk, rounded.cast("string"), F.coalesce(trend, F.lit("")),
                       F.coalesce(anomaly, F.lit(False)).cast("string"))


def _with_previous_risk(enriched: DataFrame, seq: str, settings: Settings) -> DataFrame:
    if "prev_aqi" in enriched.columns:
        return enriched.withColumn("_prev_risk", S.risk_level(F.coalesce(F.col("prev_aqi"), F.lit(0))))
    risk = F.coalesce(F.col("risk_level"), F.lit(S.NORMAL))
    framed = with_halo(enriched.withColumn("_risk", risk), "city_key", ["ts", seq], "ts", 1,
                       settings.sequence_bucket_seconds, ["_risk"])
    w = keyed_window("city_key", ["ts", seq])
    out = framed.withColumn("_prev_risk", F.coalesce(F.lag("_risk", 1).over(w), F.lit(S.NORMAL)))
    return drop_halo(out).drop("_risk")


def flag_candidates(enriched: DataFrame, seq: str, settings: Settings) -> DataFrame:
    df = _with_previous_risk(enriched, seq, settings)
    risk = F.coalesce(F.col("risk_level"), F.lit(S.NORMAL))
    aqi = F.col("aqi")
    recovery = (aqi < settings.recovery_aqi) & F.col("_prev_risk").isin(*S.HIGH_RISKS)
    anomaly = F.coalesce(F.col("anomaly"), F.lit(False))
    escalation = aqi > settings.escalation_aqi
    update = (aqi > settings.update_aqi) & (F.col("aqi_deviation_percent") > settings.update_deviation)
    kind = (
        F.when(recovery, F.lit("RECOVERY"))
        .when(anomaly, F.lit("ANOMALY"))
        .when(escalation, F.lit("ESCALATION"))
        .when(update, F.lit("UPDATE"))
    )
    return (
        df.withColumn("_risk", risk)
        .withColumn("_kind", kind)
        .withColumn("candidate", F.col("_kind").isNotNull())
        .withColumn("_fp", fingerprint(risk, F.col("aqi_deviation_percent"), F.col("aqi_trend"), anomaly))
    )


def _cooldown_scan(cooldown_us: int):
    """Greedy cooldown chain over rows sorted by (run, bucket, time, seq), streamed batch by batch.

    `_last` is the time of the run's last alert before the bucket, null where the run starts. Only the
    last alert time is carried between batches.
    """
    def scan(batches):
        current, last = None, None
        for pdf in batches:
            part = pdf[["_run_seq", "_b"]].to_numpy()
            t = pdf["_t"].to_numpy(dtype=np.int64)
            starts = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]).any(axis=1)]) if len(part) else np.array([], dtype=int)
            ends = np.r_[starts[1:], len(part)].astype(int)
            chosen = []
            for a, b in zip(starts.tolist(), ends.tolist()):
                seg = t[a:b]
                if tuple(part[a]) != current:
                    current, before = tuple(part[a]), pdf["_last"].iloc[a]
                    last = None if pd.isna(before) else int(before)
                i = 0 if last is None else int(np.searchsorted(seg, last + cooldown_us, side="left"))
                while i < len(seg):
                    chosen.append(a + i)
                    last = int(seg[i])
                    i = int(np.searchsorted(seg, last + cooldown_us, side="left"))
            yield pd.DataFrame({name: pdf[name].to_numpy()[chosen] for name in ("_run_seq", "_b", "_t", "_s")})

    return scan


def _outcomes(cooldown_us: int):
    """For one later bucket of a run: its last alert time, by when the next alert is due.

    A row (upto, out) holds for alerts due at `upto` or earlier, but after the row before. Due later than all of them, there is no
    alert in the bucket.
    """
    def table(pdf):
        t = np.sort(pdf["_t"].to_numpy(dtype=np.int64))
        following = np.searchsorted(t, t + cooldown_us, side="left")
        final = np.where(following < len(t), following, np.arange(len(t)))
        while (final[final] != final).any():
            final = final[final]
        # The run's gaps are shorter than a cooldown, so its next alert is due within one of the first row.
        out = t[final[:np.searchsorted(t, t[0] + cooldown_us, side="left") + 1]]
        ends = np.flatnonzero(np.r_[out[1:] != out[:-1], True])
        return pd.DataFrame({"_run_seq": pdf["_run_seq"].iloc[0], "_b": pdf["_b"].iloc[0], "_upto": t[ends], "_out": out[ends]})

    return table


def _carry_alert_times(cooldown_us: int):
    """Over outcomes sorted by (run, bucket, upto), the bucket where a run starts first: each bucket's last alert time before it."""
    def scan(batches):
        run = bucket = last = due = None
        for pdf in batches:
            rows = []
            for r, b, upto, out in pdf[["_run_seq", "_b", "_upto", "_out"]].itertuples(index=False):
                if r != run:
                    run, bucket, last = r, b, out
                    continue
                if b != bucket:
                    bucket, due = b, last + cooldown_us
                    rows.append((r, b, last))
                if due is not None and due <= upto:
                    last, due = out, None
            yield pd.DataFrame(rows, columns=["_run_seq", "_b", "_last"])

    return scan


def emitted_candidates(candidates: DataFrame, seq: str, settings: Settings) -> DataFrame:
    """The `seq` of each candidate that is emitted; run anchors are resolved across buckets."""
    cooldown_us = settings.alert_cooldown_seconds * 1_000_000
    order = ["ts", seq]
    width = F.col(BUCKET_US) if BUCKET_US in candidates.columns else settings.sequence_bucket_seconds
    framed = with_halo(candidates, "city_key", order, "ts", 1, width, ["_fp"])
    w = keyed_window("city_key", order)
    t = F.unix_micros(F.col("ts"))
    prev_t = F.lag(t, 1).over(w)
    prev_fp = F.lag("_fp", 1).over(w)
    start = prev_t.isNull() | (F.col("_kind") == "RECOVERY") | (t >= prev_t + cooldown_us)
    if settings.alert_on_change:
        start = start | (prev_fp != F.col("_fp"))
    flagged = drop_halo(framed.withColumn("_start", start).withColumn("_b", F.col("_bucket")))
    # Anchor of each candidate: the last run start at or before it, within its bucket...
    anchor = F.when(F.col("_start"), F.struct(F.col("ts"), F.col(seq)))
    within = Window.partitionBy("city_key", "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    flagged = flagged.withColumn("_anchor", F.last(anchor, ignorenulls=True).over(within))
    # ...or, before the bucket's first start, the last start of an earlier bucket.
    per_bucket = flagged.groupBy("city_key", "_b").agg(
        F.max(F.when(F.col("_start"), F.struct(F.col("ts"), F.col(seq)))).alias("_last_start"))
    earlier = Window.partitionBy("city_key").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.withColumn("_carried", F.last("_last_start", ignorenulls=True).over(earlier)).drop("_last_start")
    runs = flagged.join(carried, ["city_key", "_b"]).withColumn("_run", F.coalesce("_anchor", "_carried"))
    runs = save_table(runs.select(
        F.col("_run").getField(seq).alias("_run_seq"), "_b", F.unix_micros(F.col("ts")).alias("_t"), F.col(seq).alias("_s"),
        F.col("_anchor").isNull().alias("_later")), "alert-runs")

    def follow(rows: DataFrame) -> DataFrame:
        return (rows.select("_run_seq", "_b", "_t", "_s", "_last").repartition("_run_seq", "_b").sortWithinPartitions("_run_seq", "_b", "_t", "_s")
                .mapInPandas(_cooldown_scan(cooldown_us), "_run_seq long, _b long, _t long, _s long"))

    first = follow(runs.where(~F.col("_later")).withColumn("_last", F.lit(None).cast("bigint")))
    later = runs.where("_later")
    if later.isEmpty():
        return first.select(F.col("_s").alias(seq))
    outcomes = later.groupBy("_run_seq", "_b").applyInPandas(_outcomes(cooldown_us), "_run_seq long, _b long, _upto long, _out long")
    opened = first.join(later.select("_run_seq").distinct(), "_run_seq", "left_semi").groupBy("_run_seq", "_b").agg(F.max("_t").alias("_out"))
    times = (outcomes.unionByName(opened, allowMissingColumns=True).repartition("_run_seq").sortWithinPartitions("_run_seq", "_b", "_upto")
             .mapInPandas(_carry_alert_times(cooldown_us), "_run_seq long, _b long, _last long"))
    return first.unionByName(follow(later.join(times, ["_run_seq", "_b"]))).select(F.col("_s").alias(seq))


def gate_columns(candidates: DataFrame, seq: str = "msg_seq") -> list[str]:
    """What `emitted_candidates` needs of flagged candidates."""
    return ["city_key", "ts", seq, "_fp", "_kind"] + ([BUCKET_US] if BUCKET_US in candidates.columns else [])


def decide_alerts(enriched: DataFrame, settings: Settings = DEFAULT, seq: str = "msg_seq") -> DataFrame:
    """Every reading with candidate (a rule matches ignoring the gate) and the emitted alert_type."""
    flagged = flag_candidates(enriched, seq, settings)
    candidates = flagged.filter(F.col("candidate"))
    emitted = emitted_candidates(candidates.select(*gate_columns(candidates, seq)), settings=settings, seq=seq)
    emitted = emitted.withColumn("_emitted", F.lit(True))
    out = flagged.join(emitted, seq, "left")
    return out.withColumn("alert_type", F.when(F.col("_emitted"), F.col("_kind"))).drop("_emitted")


def alert_decisions(enriched: DataFrame, settings: Settings = DEFAULT, seq: str = "msg_seq") -> DataFrame:
    return decide_alerts(enriched, settings, seq).select(seq, "city_key", "ts", "candidate", "alert_type")


def alert_records(decided: DataFrame, seq: str = "msg_seq", keep: list[Column] | None = None) -> DataFrame:
    """One stored alert per emitted decision, with a deterministic id; `keep` adds columns of its reading."""
    a = decided.filter(F.col("alert_type").isNotNull())
    kind = F.col("alert_type")
    city = F.when(F.col("city_key").isNull() | (F.col("city_key") == ""), F.lit("unknown")).otherwise(F.col("city_key"))
    recovery_text = F.format_string(
        "Air quality in %s has recovered: AQI %d, health score %.1f.", city, F.col("aqi"),
        F.coalesce(F.col("city_health_score"), F.lit(0.0)))
    generic = F.concat(F.lit("Air quality alert for "), city, F.lit("."))
    base = F.coalesce(F.col("alert_message"), generic)
    message = (
        F.when(kind == "RECOVERY", recovery_text)
        .when(kind == "ESCALATION", F.concat(F.lit("[ESCALATION] "), base))
        .otherwise(base)
    )
    state = F.when(kind == "RECOVERY", F.lit("RESOLVED")).when(kind == "ESCALATION", F.lit("ESCALATED")).otherwise(F.lit("NEW"))
    ident = F.sha2(F.concat_ws("|", F.col("city_key"), F.unix_micros(F.col("ts")).cast("string"),
                               F.col(seq).cast("string"), kind), 256)
    return a.select(
        ident.alias("id"),
        F.col(seq),
        city.alias("city"),
        F.col("ts").alias("recorded_at"),
        F.coalesce(F.col("risk_level"), F.lit(S.NORMAL)).alias("risk_level"),
        message.alias("message"),
        "aqi",
        "city_health_score",
        "primary_driver",
        kind.alias("alert_type"),
        state.alias("alert_state"),
        *(keep or []),
    )


def raise_alerts(enriched: DataFrame, settings: Settings = DEFAULT, seq: str = "msg_seq") -> DataFrame:
    return alert_records(decide_alerts(enriched, settings, seq), seq)


def urgent_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts at HIGH_RISK or SEVERE with a headline naming city, AQI and risk."""
    return alerts.filter(F.col("risk_level").isin(*S.HIGH_RISKS)).select(
        "id", "msg_seq", "city", "aqi", "risk_level",
        F.format_string("%s: AQI %d, %s", F.upper(F.col("city")), F.col("aqi"), F.col("risk_level")).alias("headline"),
    )


def _newest():
    return [F.col("recorded_at").desc(), F.col("msg_seq").desc()]


def recent_alerts(alerts: DataFrame, limit: int = 20, settings: Settings = DEFAULT) -> DataFrame:
    """The newest min(limit, held) alerts overall, newest first, numbered from 1."""
    k = max(0, min(limit, settings.recent_alerts_held))
    top = alerts.orderBy(*_newest()).limit(k)
    w = Window.orderBy(*_newest())
    return top.withColumn("position", F.row_number().over(w)).select(
        "position", "id", "msg_seq", "city", "recorded_at", "risk_level", "aqi", "alert_type", "alert_state")


def city_alerts(alerts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each city's newest alerts (up to the per-city limit), newest first."""
    keyed = alerts.withColumn("city", F.lower(F.col("city")))
    top = top_k_per_key(keyed, "city", _newest(), settings.city_alerts_held, "recorded_at",
                        settings.sequence_bucket_seconds)
    return top.select("city", F.col("position").cast("int"), "id", "msg_seq", "recorded_at", "risk_level", "aqi", "alert_type")


def alert_history(alerts: DataFrame, levels: list[str] | None = None, city: str | None = None) -> DataFrame:
    """Stored alerts with a risk in `levels` (empty: all) and optionally one city, newest first."""
    chosen = list(S.HIGH_RISKS) if levels is None else list(levels)
    df = alerts
    if chosen:
        df = df.filter(F.col("risk_level").isin(*chosen))
    if city is not None:
        df = df.filter(F.lower(F.col("city")) == city.strip().lower())
    return positions(df, _newest()).select(
        "position", "id", "msg_seq", "city", "recorded_at", "risk_level", "alert_type", "alert_state")
