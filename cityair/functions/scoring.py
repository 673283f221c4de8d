"""Per-reading scoring rules as column expressions.

Every rule is a pure function of one reading's columns, so the same expression serves
batch jobs, streaming jobs and tests, and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Risk levels from AQI alone, checked from the top: (lower bound, exclusive), level.
RISK_LEVELS = [(200, "SEVERE"), (150, "HIGH_RISK"), (100, "ELEVATED")]
NORMAL = "NORMAL"
HIGH_RISKS = ["HIGH_RISK", "SEVERE"]
ALERTING_RISKS = ["ELEVATED", "HIGH_RISK", "SEVERE"]

# AQI penalty brackets: (upper bound, inclusive), penalty; above the last bound costs 60.
AQI_PENALTIES = [(50, 0.0), (100, 10.0), (150, 20.0), (200, 30.0), (300, 45.0)]
AQI_PENALTY_MAX = 60.0
# PM2.5 penalty: above 60 costs 20, above 35 costs 10.
PM25_PENALTIES = [(60.0, 20.0), (35.0, 10.0)]
TEMPERATURE_LIMIT, TEMPERATURE_PENALTY = 35.0, 5.0
HUMIDITY_LIMIT, HUMIDITY_PENALTY = 80.0, 5.0

# Primary driver: name and divisor, in tie-break order.
DRIVERS = [("AQI", 300.0), ("PM2.5", 100.0), ("temperature", 50.0), ("humidity", 100.0)]

# AQI bands for display: (upper bound, inclusive), label; above 300 is Hazardous.
AQI_BANDS = [(50, "Good"), (100, "Moderate"), (150, "Unhealthy-S"), (200, "Unhealthy"), (300, "Very Unhealthy")]
AQI_BAND_TOP = "Hazardous"
# Health-score bands: (lower bound, inclusive), label; below 25 is critical.
SCORE_BANDS = [(75, "excellent"), (50, "good"), (25, "warning")]
SCORE_BAND_BOTTOM = "critical"

# Provider AQI level 1..5 to the numeric AQI scale.
PROVIDER_LEVELS = {1: 50, 2: 100, 3: 150, 4: 250, 5: 350}


def nonneg(col: Column) -> Column:
    """Null as 0 and negatives as 0."""
    return F.greatest(F.coalesce(col.cast("double"), F.lit(0.0)), F.lit(0.0))


def risk_level(aqi: Column) -> Column:
    level = F.lit(NORMAL)
    for bound, name in reversed(RISK_LEVELS):
        level = F.when(nonneg(aqi) > F.lit(float(bound)), F.lit(name)).otherwise(level)
    return level


def aqi_penalty(aqi: Column) -> Column:
    a = nonneg(aqi)
    col = F.lit(AQI_PENALTY_MAX)
    for bound, penalty in reversed(AQI_PENALTIES):
        col = F.when(a <= F.lit(float(bound)), F.lit(penalty)).otherwise(col)
    return col


def pm25_penalty(pm25_scored: Column) -> Column:
    p = nonneg(pm25_scored)
    col = F.lit(0.0)
    for bound, penalty in reversed(PM25_PENALTIES):
        col = F.when(p > F.lit(bound), F.lit(penalty)).otherwise(col)
    return col


def temperature_penalty(temperature: Column) -> Column:
    return F.when(temperature > F.lit(TEMPERATURE_LIMIT), F.lit(TEMPERATURE_PENALTY)).otherwise(F.lit(0.0))


def humidity_penalty(humidity: Column) -> Column:
    return F.when(humidity > F.lit(HUMIDITY_LIMIT), F.lit(HUMIDITY_PENALTY)).otherwise(F.lit(0.0))


def health_score_from_penalties(*penalties: Column) -> Column:
    total = penalties[0]
    for p in penalties[1:]:
        total = total + p
    return F.least(F.greatest(F.lit(100.0) - total, F.lit(0.0)), F.lit(100.0))


def health_score(aqi: Column, pm25_scored: Column, temperature: Column, humidity: Column) -> Column:
    return health_score_from_penalties(
        aqi_penalty(aqi), pm25_penalty(pm25_scored), temperature_penalty(temperature), humidity_penalty(humidity)
    )


def primary_driver(aqi: Column, pm25_scored: Column, temperature: Column, humidity: Column) -> Column:
    impacts = [nonneg(c) / F.lit(div) for c, (_, div) in zip((aqi, pm25_scored, temperature, humidity), DRIVERS)]
    top = F.greatest(*impacts)
    col = F.lit(DRIVERS[-1][0])
    for impact, (name, _) in reversed(list(zip(impacts, DRIVERS))):
        col = F.when(impact >= top, F.lit(name)).otherwise(col)
    return col


def aqi_band(aqi: Column) -> Column:
    col = F.when(aqi.isNotNull(), F.lit(AQI_BAND_TOP))
    for bound, name in reversed(AQI_BANDS):
        col = F.when(aqi <= F.lit(bound), F.lit(name)).otherwise(col)
    return col


def score_band(score: Column) -> Column:
    s = F.coalesce(score, F.lit(0.0))
    col = F.lit(SCORE_BAND_BOTTOM)
    for bound, name in reversed(SCORE_BANDS):
        col = F.when(s >= F.lit(float(bound)), F.lit(name)).otherwise(col)
    return col


def rescale_provider_aqi(level: Column) -> Column:
    col = F.lit(0)
    for lvl, value in sorted(PROVIDER_LEVELS.items(), reverse=True):
        col = F.when(level == F.lit(lvl), F.lit(value)).otherwise(col)
    return F.when(level.isNotNull(), col).cast("int")


def normalized_confidence(score: Column) -> Column:
    """Null or non-positive confidence is 0.5; otherwise min(1, x) rounded half-even to 2 decimals."""
    from cityair.functions.rounding import half_even

    return F.when(score.isNull() | (score <= F.lit(0.0)), F.lit(0.5)).otherwise(
        half_even(F.least(score, F.lit(1.0)), 2)
    )


def validation_or_unavailable(status: Column) -> Column:
    return F.when(status.isNull() | (status == F.lit("")), F.lit("UNAVAILABLE")).otherwise(status)


def context_message(city: Column, risk: Column, deviation: Column, trend_delta: Column,
                    anomaly: Column, driver: Column, status: Column) -> Column:
    """What stands behind a reading, as notes after the city's name; notes without a value are left out."""
    signed = lambda value, of: F.when(value.isNotNull(), F.concat(F.format_string("%+.1f%%", value), F.lit(f" on {of}")))
    checks = {"MATCH": "a second source confirms it", "MINOR_DEVIATION": "a second source is a little off",
              "MAJOR_DEVIATION": "a second source contradicts it"}
    notes = [
        F.concat(F.lit("risk "), F.lower(risk)),
        signed(deviation, "the long-term mean"),
        signed(trend_delta, "the last readings"),
        F.when(anomaly, F.lit("sudden jump")),
        F.concat(F.lit("set by "), driver),
        F.coalesce(*[F.when(status == F.lit(s), F.lit(note)) for s, note in checks.items()], F.lit("not checked against a second source")),
    ]
    return F.concat(F.coalesce(city, F.lit("Unnamed city")), F.lit(": "), F.concat_ws("; ", *notes))


def recommendation(risk: Column, trend: Column, driver: Column, aqi: Column) -> Column:
    """Advice in two sentences: what the risk group allows now, and when to look again given the trend."""
    now = (
        F.when(risk.isin(*HIGH_RISKS), F.lit("cancel outdoor sport and run air filters."))
        .when(risk == F.lit("ELEVATED"), F.lit("hold sport indoors for children and people with asthma or heart disease."))
        .otherwise(F.lit("no limits on time outdoors."))
    )
    later = (
        F.when(trend == F.lit("RISING"), F.lit("Values climb: look again within the hour."))
        .when(trend == F.lit("FALLING"), F.lit("Values drop: this may be relaxed later today."))
        .otherwise(F.lit("Values hold: look again tomorrow."))
    )
    cause = F.concat(F.coalesce(driver, F.lit("AQI")), F.lit(" (AQI "), F.coalesce(aqi.cast("string"), F.lit("unknown")), F.lit("): "))
    return F.concat(cause, now, F.lit(" "), later)
