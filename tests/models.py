"""Plain sequential models of the per-city rules, written from the rule descriptions.

They process one city's readings one at a time, the way a single-machine consumer
would, and serve as the brute-force reference for the distributed plans.
"""

import math

NORMAL = "NORMAL"
HIGH = {"HIGH_RISK", "SEVERE"}


def py_round_even(x, d):
    return round(x * 10**d) / 10**d + 0.0


def risk_of(aqi):
    a = max(aqi or 0, 0)
    return "SEVERE" if a > 200 else "HIGH_RISK" if a > 150 else "ELEVATED" if a > 100 else NORMAL


def window_model(aqis):
    """Per position: (window_size, rolling, trend, anomaly, change_pct) for one city's AQIs in order."""
    out = []
    for i, a in enumerate(aqis):
        win = aqis[max(0, i - 9): i + 1]
        n = len(win)
        rolling = py_round_even(sum(win) / n, 1) if n >= 3 else None
        if n < 10:
            trend = "STABLE"
        else:
            recent, prev = sum(win[5:]) / 5, sum(win[:5]) / 5
            trend = "RISING" if recent > prev + 5 else "FALLING" if recent < prev - 5 else "STABLE"
        anomaly = rolling is not None and rolling > 0 and a > 1.3 * rolling
        past = aqis[i - 9] if i >= 9 else None
        change = py_round_even((a - past) / past * 100, 1) if past is not None and past > 0 else None
        out.append((n, rolling, trend, anomaly, change))
    return out


def fingerprint(risk, dev, trend, anomaly):
    return f"{risk}|{math.floor((dev or 0.0) + 0.5)}|{trend or ''}|{str(bool(anomaly)).lower()}"


def alert_model(rows, cooldown_s=600, on_change=True):
    """rows: one city's readings in order as dicts (t seconds, aqi, risk, dev, trend, anomaly).

    Returns the alert type or None per row.
    """
    prev_risk, last_t, last_fp = NORMAL, None, None
    out = []
    for r in rows:
        risk = r["risk"] or NORMAL
        fp = fingerprint(risk, r["dev"], r["trend"], r["anomaly"])
        gate = last_t is None or (on_change and fp != last_fp) or r["t"] >= last_t + cooldown_s
        kind = None
        if r["aqi"] < 120 and prev_risk in HIGH:
            kind = "RECOVERY"
        elif gate and r["anomaly"]:
            kind = "ANOMALY"
        elif gate and r["aqi"] > 200:
            kind = "ESCALATION"
        elif gate and r["aqi"] > 150 and (r["dev"] or 0) > 20:
            kind = "UPDATE"
        if kind:
            last_t, last_fp = r["t"], fp
        prev_risk = risk
        out.append(kind)
    return out
