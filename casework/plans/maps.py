"""Data behind the maps and the ranked bars: area values, office points, choropleth classes, and the
positions of probation offices from two place lists.

Areas and points are dimension-sized (states, districts, offices); the per-place metric is an
aggregation of the dashboard rows, joined to the dimension. Scaling (marker radius, class breaks) needs
the min and max over all places: they are computed by one aggregation and read back as two numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.functions.codes import blank_to_null
from casework.functions.formatting import percent, thousands
from casework.functions.labels import UNKNOWN
from casework.operators import metrics as M
from casework.operators.decode import district_label
from casework.operators.small import small_side
from casework.plans import base
from casework.plans.dashboard import METRIC_BY_GEO_SQL
from casework.plans.sqltext import DASHBOARD_WITH
from casework.sources.tables import read_table


# ---------------------------------------------------------------- office positions

def office_positions(office_codes: DataFrame, places: DataFrame, geocodes: DataFrame) -> DataFrame:
    """(po_office, state_name, lat, long, source) for offices found in the gazetteer or the geocoder.

    Offices are distinct (trimmed office name, state). The gazetteer wins; the geocoder is used only
    for offices the gazetteer lacks, by 'Office, ST' with ST the state's abbreviation from the gazetteer;
    among several candidates the highest match score, then the smallest latitude.
    """
    offices = office_codes.select(F.trim("office_name").alias("po_office"), F.col("state").alias("state_name")).distinct()
    gaz = places.select(
        F.trim("po_office").alias("_g_office"), F.trim("state_name").alias("_g_state"), "lat", "long"
    ).groupBy("_g_office", "_g_state").agg(F.min(F.struct("lat", "long")).alias("_g"))
    abbrev = places.select(F.trim("state_name").alias("_a_state"), F.trim("state_abb").alias("state_abb")) \
        .groupBy("_a_state").agg(F.min("state_abb").alias("state_abb"))
    geo = geocodes.filter(F.col("lat").isNotNull() & F.col("long").isNotNull()).groupBy("place").agg(
        F.max(F.struct("match_score", (-F.col("lat")).alias("neg_lat"), "lat", "long")).alias("_c")
    )
    with_gaz = offices.join(small_side(gaz), (F.trim("po_office") == F.col("_g_office")) & (F.trim("state_name") == F.col("_g_state")), "left")
    with_abb = with_gaz.join(small_side(abbrev), F.trim("state_name") == F.col("_a_state"), "left")
    place = F.concat(F.col("po_office"), F.lit(", "), F.col("state_abb"))
    with_geo = with_abb.join(small_side(geo), place == F.col("place"), "left")
    out = with_geo.select(
        "po_office",
        "state_name",
        F.coalesce(F.col("_g.lat"), F.col("_c.lat")).alias("lat"),
        F.coalesce(F.col("_g.long"), F.col("_c.long")).alias("long"),
        F.when(F.col("_g").isNotNull(), F.lit("gazetteer")).when(F.col("_c").isNotNull(), F.lit("geocoder")).alias("source"),
    )
    return out.filter(F.col("source").isNotNull())


def locate_offices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map position of every probation office, gazetteer first, geocoded place list otherwise."""
    return office_positions(
        read_table(spark, base_dir, "office_codes"),
        read_table(spark, base_dir, "office_places"),
        read_table(spark, base_dir, "place_geocodes"),
    )


LOCATE_OFFICES_SQL = """
WITH o AS (SELECT DISTINCT trim(office_name) AS po_office, state AS state_name FROM office_codes),
g AS (SELECT trim(po_office) AS go, trim(state_name) AS gs, min(lat) AS lat, arg_min(long, lat) AS long
      FROM office_places GROUP BY 1, 2),
a AS (SELECT trim(state_name) AS s, min(trim(state_abb)) AS abb FROM office_places GROUP BY 1),
c AS (SELECT place, lat, long FROM place_geocodes WHERE lat IS NOT NULL AND long IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY place ORDER BY match_score DESC, lat, long) = 1),
j AS (SELECT o.po_office, o.state_name, g.lat AS glat, g.long AS glong, c.lat AS clat, c.long AS clong,
             g.go IS NOT NULL AS in_g, c.place IS NOT NULL AS in_c
      FROM o LEFT JOIN g ON trim(o.po_office) = g.go AND trim(o.state_name) = g.gs
      LEFT JOIN a ON trim(o.state_name) = a.s
      LEFT JOIN c ON c.place = o.po_office || ', ' || a.abb)
SELECT po_office, state_name, CASE WHEN in_g THEN glat ELSE clat END AS lat, CASE WHEN in_g THEN glong ELSE clong END AS long,
       CASE WHEN in_g THEN 'gazetteer' ELSE 'geocoder' END AS source
FROM j WHERE in_g OR in_c"""


# ---------------------------------------------------------------- areas

def area_names(office_codes: DataFrame, geo: str) -> DataFrame:
    """Distinct states, or district labels, of the office list (the map's areas)."""
    if geo == "state_name":
        return office_codes.select(F.col("state").alias("geo_value")).distinct()
    if geo == "state_district":
        return office_codes.select(
            district_label(F.col("state"), blank_to_null("state_district")).alias("geo_value")
        ).distinct()
    raise ValueError("areas are state_name or state_district")


def value_label(value: Column, outcome: str) -> Column:
    """'12.35%' for a rate, '1,234' for a sum."""
    return percent(value, 2) if outcome in M.RATES else thousands(value)


def map_layer_rows(spark: SparkSession, base_dir: str, spec=None, geo: str = "state_name",
                   outcome: str = "supervised_release_rate") -> DataFrame:
    metric = M.metric_by(base.dashboard_rows(spark, base_dir), geo, outcome, spec or M.FilterSpec())
    areas = area_names(read_table(spark, base_dir, "office_codes"), geo)
    joined = areas.join(metric.withColumnRenamed("geo_value", "_m"), F.col("geo_value") == F.col("_m"), "left")
    value = F.coalesce(F.col("value"), F.lit(0.0))
    return joined.select("geo_value", value.alias("value"))


def map_layer(spark: SparkSession, base_dir: str, spec=None, geo: str = "state_name",
              outcome: str = "supervised_release_rate") -> DataFrame:
    """Every area of the office list with the outcome (0 when it has no passing row) and a label."""
    rows = map_layer_rows(spark, base_dir, spec, geo, outcome)
    return rows.withColumn("label", F.concat(F.col("geo_value"), F.lit(": "), value_label(F.col("value"), outcome)))


MAP_LAYER_SQL = DASHBOARD_WITH + f""",
m AS (SELECT geo_value AS mg, CASE WHEN t = 0 THEN NULL ELSE s / t END AS value
      FROM (SELECT state_name AS geo_value, sum(supervised_release_flag) AS s, sum(total_sentenced) AS t FROM dash
            WHERE age IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY 1)),
a AS (SELECT DISTINCT state AS geo_value FROM office_codes),
v AS (SELECT a.geo_value, coalesce(m.value, 0.0) AS value FROM a LEFT JOIN m ON a.geo_value = m.mg)
SELECT geo_value, value, geo_value || ': ' || printf('%.2f', round(CAST(value AS DECIMAL(24,14)) * 100, 2)) || '%' AS label FROM v"""


def _min_max(df: DataFrame, column: str) -> tuple[float | None, float | None]:
    r = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).collect()[0]
    return r["lo"], r["hi"]


def map_points(spark: SparkSession, base_dir: str, spec=None, outcome: str = "supervised_release_rate",
               by_name_only: bool = False) -> DataFrame:
    """Located offices with the outcome (0 when none) and a marker radius scaled to 4..12.

    by_name_only joins values by office name alone, so offices of the same name in several states share
    one merged value (the looser join of simpler maps, kept for comparison); off by default.
    """
    rows = M.apply_filter(base.dashboard_rows(spark, base_dir), spec or M.FilterSpec())
    keys = ["po_office"] if by_name_only else ["po_office", "state_name"]
    agg = rows.groupBy(*keys).agg(*M.measure_sums()).select(*[F.col(k).alias("_" + k) for k in keys],
                                                            M.outcome_value(outcome).alias("value"))
    points = locate_offices(spark, base_dir)
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(k) == F.col("_" + k))
    valued = points.join(agg, cond, "left").select(
        "po_office", "state_name", "lat", "long", F.coalesce(F.col("value"), F.lit(0.0)).alias("value")
    ).persist()
    lo, hi = _min_max(valued, "value")
    if lo is None or hi == lo:
        radius = F.lit(8.0)
    else:
        radius = F.lit(4.0) + F.lit(8.0) * (F.col("value") - F.lit(lo)) / F.lit(hi - lo)
    return valued.withColumn("radius", radius)


MAP_POINTS_SQL = DASHBOARD_WITH + f""",
p AS ({LOCATE_OFFICES_SQL}),
agg AS (SELECT po_office AS ao, state_name AS ast, CASE WHEN t = 0 THEN NULL ELSE s / t END AS value
        FROM (SELECT po_office, state_name, sum(supervised_release_flag) AS s, sum(total_sentenced) AS t FROM dash
              WHERE age IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY 1, 2)),
v AS (SELECT p.po_office, p.state_name, p.lat, p.long, coalesce(agg.value, 0.0) AS value
      FROM p LEFT JOIN agg ON p.po_office = agg.ao AND p.state_name = agg.ast),
mm AS (SELECT min(value) AS lo, max(value) AS hi FROM v)
SELECT po_office, state_name, lat, long, value,
       CASE WHEN hi = lo THEN 8.0 ELSE 4.0 + 8.0 * (value - lo) / (hi - lo) END AS radius
FROM v, mm"""


def nice_step(lo: float, hi: float, k: int) -> float:
    """Smallest number of the form {1, 2, 5} x 10^e that is >= (hi - lo) / k; 1 when hi == lo."""
    width = (hi - lo) / k
    if width <= 0:
        return 1.0
    e = math.floor(math.log10(width))
    for exp in (e - 1, e, e + 1):
        for m in (1, 2, 5):
            cand = float(f"{m}e{exp}")
            if cand >= width:
                return cand
    return float(f"1e{e + 2}")


def map_classes(spark: SparkSession, base_dir: str, spec=None, geo: str = "state_name",
                outcome: str = "supervised_release_rate", k: int = 5) -> DataFrame:
    """Each area's value assigned to one of about k equal-width classes with round break points."""
    layer = map_layer_rows(spark, base_dir, spec, geo, outcome).persist()
    lo, hi = _min_max(layer, "value")
    if lo is None:
        return layer.select("geo_value", "value", F.lit(None).cast("int").alias("class_index"),
                            F.lit(None).cast("double").alias("class_low"), F.lit(None).cast("double").alias("class_high"))
    step = nice_step(lo, hi, k) if hi != lo else 1.0
    start = math.floor(lo / step) * step
    pos = (F.col("value") - F.lit(start)) / F.lit(step)
    idx = F.floor(pos).cast("int") + 1
    at_break = (F.col("value") == F.lit(hi)) & (pos == F.floor(pos)) & (idx > 1)
    idx = F.when(at_break, idx - 1).otherwise(idx)
    out = layer.withColumn("class_index", idx.cast("int"))
    return out.select(
        "geo_value", "value", "class_index",
        (F.lit(start) + (F.col("class_index") - 1) * F.lit(step)).alias("class_low"),
        (F.lit(start) + (F.col("class_index") - 1) * F.lit(step) + F.lit(step)).alias("class_high"),
    )


def ranked_bars(spark: SparkSession, base_dir: str, spec=None, geo: str = "state_name",
                outcome: str = "supervised_release_rate") -> DataFrame:
    """Places with a known name and a value, ranked from the smallest value (bar_rank 1)."""
    metric = M.metric_by(base.dashboard_rows(spark, base_dir), geo, outcome, spec or M.FilterSpec())
    known = metric.filter(F.col("geo_value").isNotNull() & (F.col("geo_value") != UNKNOWN) & F.col("value").isNotNull())
    w = Window.orderBy(F.col("value").asc(), F.col("geo_value").asc())
    return known.withColumn("bar_rank", F.row_number().over(w).cast("int"))


RANKED_BARS_SQL = (
    "WITH m AS (" + METRIC_BY_GEO_SQL + ") SELECT geo_value, value, "
    "CAST(row_number() OVER (ORDER BY value, geo_value) AS INTEGER) AS bar_rank FROM m "
    f"WHERE geo_value IS NOT NULL AND geo_value <> '{UNKNOWN}' AND value IS NOT NULL"
)

