"""District survey jobs: cleaning, features, profiles, splits and sampling checks.

The raw ``districts`` table repeats some rows; every job here works on one
row per ``district_id``. Each job takes the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..core.keyed import uniform_sql
from ..core.quantiles import exact_median
from ..operators import aggregate as agg
from ..operators.split import id_hash_test, random_split, stratified_split
from ..sources.tables import read_table

NUMERIC = ["longitude", "latitude", "housing_median_age", "total_rooms", "total_bedrooms",
           "population", "households", "median_income", "median_house_value"]

# Proximity levels after trimming and upper-casing, and the indicator column of each.
PROXIMITY_LEVELS = [("<1H OCEAN", "prox_lt1h_ocean"), ("INLAND", "prox_inland"), ("ISLAND", "prox_island"),
                    ("NEAR BAY", "prox_near_bay"), ("NEAR OCEAN", "prox_near_ocean")]

SEED = 42


def distinct_districts(spark: SparkSession, root: str) -> DataFrame:
    """One row per district_id (rows sharing an id are copies)."""
    return read_table(spark, root, "districts").dropDuplicates(["district_id"])


def income_category(col="median_income"):
    """Income stratum: min(ceil(median_income / 1.5), 5), as a double."""
    return F.least(F.ceil(F.col(col) / 1.5), F.lit(5)).cast("double")


def proximity_level(col="ocean_proximity"):
    """Proximity level with surrounding white space removed, upper-cased; null stays null."""
    return F.upper(F.trim(F.col(col)))


def district_features(spark: SparkSession, root: str) -> DataFrame:
    """Prepared feature table: income category, filled bedrooms, ratios and proximity indicators."""
    d = distinct_districts(spark, root)
    med = exact_median(d, [], "total_bedrooms", "med").first()
    fill = float(med["med"]) if med is not None else None
    filled = F.coalesce(F.col("total_bedrooms"), F.lit(fill))
    level = proximity_level()
    out = d.select(
        "district_id",
        income_category().alias("income_cat"),
        filled.alias("bedrooms_filled"),
        (F.col("total_rooms") / F.nullif(F.col("households"), F.lit(0.0))).alias("rooms_per_household"),
        (filled / F.nullif(F.col("total_rooms"), F.lit(0.0))).alias("bedrooms_per_room"),
        (F.col("population") / F.nullif(F.col("households"), F.lit(0.0))).alias("population_per_household"),
        level.alias("level"))
    for lv, name in PROXIMITY_LEVELS:
        out = out.withColumn(name, F.coalesce((F.col("level") == F.lit(lv)).cast("int"), F.lit(0)))
    return out


DISTRICT_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT ON (district_id) * FROM districts),
m AS (SELECT quantile_cont(total_bedrooms, 0.5) AS med FROM d)
SELECT district_id,
       CAST(least(ceil(median_income / 1.5), 5) AS DOUBLE) AS income_cat,
       coalesce(total_bedrooms, m.med) AS bedrooms_filled,
       total_rooms / nullif(households, 0) AS rooms_per_household,
       coalesce(total_bedrooms, m.med) / nullif(total_rooms, 0) AS bedrooms_per_room,
       population / nullif(households, 0) AS population_per_household,
       upper(trim(ocean_proximity)) AS level,
       coalesce(CAST(upper(trim(ocean_proximity)) = '<1H OCEAN' AS INT), 0) AS prox_lt1h_ocean,
       coalesce(CAST(upper(trim(ocean_proximity)) = 'INLAND' AS INT), 0) AS prox_inland,
       coalesce(CAST(upper(trim(ocean_proximity)) = 'ISLAND' AS INT), 0) AS prox_island,
       coalesce(CAST(upper(trim(ocean_proximity)) = 'NEAR BAY' AS INT), 0) AS prox_near_bay,
       coalesce(CAST(upper(trim(ocean_proximity)) = 'NEAR OCEAN' AS INT), 0) AS prox_near_ocean
FROM d, m
"""


def district_profile(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of each numeric district column."""
    return agg.describe(distinct_districts(spark, root), NUMERIC)


def _unpivot_sql(cols: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM d" for c in cols)


DISTRICT_PROFILE_SQL = f"""
WITH d AS (SELECT DISTINCT ON (district_id) * FROM districts),
l AS ({_unpivot_sql(NUMERIC)})
SELECT column_name, count(value) AS n_non_null, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM l GROUP BY column_name
"""


def proximity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Districts per proximity level with share and most-common-first rank."""
    d = distinct_districts(spark, root).select(proximity_level().alias("level"))
    return agg.value_counts(d, "level", name="n_districts")


PROXIMITY_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT ON (district_id) upper(trim(ocean_proximity)) AS level FROM districts),
c AS (SELECT level, count(*) AS n_districts FROM d WHERE level IS NOT NULL GROUP BY level)
SELECT level, n_districts, n_districts / sum(n_districts) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n_districts DESC, level) AS INT) AS rank
FROM c
"""

CORRELATED = [c for c in NUMERIC if c != "median_house_value"]


def value_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each numeric column with median_house_value, ranked."""
    return agg.correlations(distinct_districts(spark, root), CORRELATED, "median_house_value")


VALUE_CORRELATIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (district_id) * FROM districts),
l AS ({unp}),
c AS (SELECT column_name,
             CASE WHEN var_pop(value) > 0 AND var_pop(y) > 0 THEN corr(value, y) END AS correlation,
             count(*) AS n_pairs
      FROM l WHERE value IS NOT NULL AND y IS NOT NULL GROUP BY column_name)
SELECT column_name, correlation, n_pairs,
       CAST(row_number() OVER (ORDER BY correlation DESC NULLS LAST, column_name) AS INT) AS rank
FROM c
""".format(unp=" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value, median_house_value AS y FROM d" for c in CORRELATED))


def district_histograms(spark: SparkSession, root: str) -> DataFrame:
    """50 equal-width bins per numeric column, empty bins included."""
    return agg.histogram(distinct_districts(spark, root), NUMERIC, 50)


DISTRICT_HISTOGRAMS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (district_id) * FROM districts),
l AS (SELECT * FROM ({_unpivot_sql(NUMERIC)}) WHERE value IS NOT NULL),
r0 AS (SELECT column_name, min(value) AS lo, max(value) AS hi FROM l GROUP BY column_name),
r AS (SELECT column_name, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM r0),
b AS (SELECT l.column_name, CAST(least(floor((value - lo) / ((hi - lo) / 50)), 49) AS INT) AS bin
      FROM l JOIN r USING (column_name)),
c AS (SELECT column_name, bin, count(*) AS n_values FROM b GROUP BY ALL),
s AS (SELECT column_name, lo, hi, CAST(unnest(range(0, 50)) AS INT) AS bin FROM r)
SELECT s.column_name, s.bin, lo + s.bin * ((hi - lo) / 50) AS lower,
       CASE WHEN s.bin = 49 THEN hi ELSE lo + (s.bin + 1) * ((hi - lo) / 50) END AS upper,
       coalesce(n_values, 0) AS n_values
FROM s LEFT JOIN c ON s.column_name = c.column_name AND s.bin = c.bin
"""


def geo_density_grid(spark: SparkSession, root: str) -> DataFrame:
    """District count, mean value, population and income per half-degree cell."""
    d = distinct_districts(spark, root)
    g = agg.density_grid(d, "longitude", "latitude", 0.5, {
        "n_districts": F.count(F.lit(1)).cast("long"),
        "mean_value": F.avg("median_house_value"),
        "total_population": F.sum("population").cast("double"),
        "mean_income": F.avg("median_income")})
    return g.withColumnRenamed("cell_x", "cell_lon").withColumnRenamed("cell_y", "cell_lat")


GEO_DENSITY_GRID_SQL = """
WITH d AS (SELECT DISTINCT ON (district_id) * FROM districts)
SELECT floor(longitude / 0.5) * 0.5 AS cell_lon, floor(latitude / 0.5) * 0.5 AS cell_lat,
       count(*) AS n_districts, avg(median_house_value) AS mean_value,
       CAST(sum(population) AS DOUBLE) AS total_population, avg(median_income) AS mean_income
FROM d GROUP BY 1, 2
"""


def district_split_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Hold out districts whose id hash byte is at most 51 (about a fifth), stable as data grows."""
    d = distinct_districts(spark, root)
    return d.select("district_id", id_hash_test(F.col("district_id"), 0.2).alias("is_test"))


def id_hash_test_sql(col: str) -> str:
    """DuckDB form of :func:`id_hash_test` at ratio 0.2."""
    h = f"lpad(hex(CAST({col} AS BIGINT)), 16, '0')"
    le = " || ".join(f"substr({h}, {15 - 2 * i}, 2)" for i in range(8))
    return f"(CAST(('0x' || right(md5(unhex({le})), 2)) AS INTEGER) < 51.2)"


DISTRICT_SPLIT_BY_ID_SQL = f"""
SELECT DISTINCT district_id, {id_hash_test_sql('district_id')} AS is_test FROM districts
"""


def income_strata_split(spark: SparkSession, root: str) -> DataFrame:
    """Stratified 80/20 split by income category with exact largest-remainder quotas."""
    d = distinct_districts(spark, root).select("district_id", income_category().alias("income_cat"))
    out, _ = stratified_split(d, "district_id", "income_cat", 0.2, SEED)
    return out.select("district_id", "income_cat", "is_test")


def _quota_sql(seed: int) -> str:
    from ..core.keyed import uniform_sql
    return f"""
d AS (SELECT DISTINCT ON (district_id) district_id,
             CAST(least(ceil(median_income / 1.5), 5) AS DOUBLE) AS income_cat FROM districts),
n AS (SELECT count(*) AS n, CAST(ceil(0.2 * count(*) - 1e-12) AS BIGINT) AS t FROM d),
s AS (SELECT income_cat, count(*) AS n_s FROM d GROUP BY income_cat),
q0 AS (SELECT income_cat, n_s, (t * n_s) // n AS base, t * n_s - ((t * n_s) // n) * n AS rem, t
       FROM s, n),
q AS (SELECT income_cat, n_s, t, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, income_cat)
                                   <= t - sum(base) OVER () THEN 1 ELSE 0 END AS quota FROM q0),
r AS (SELECT d.district_id, d.income_cat,
             row_number() OVER (PARTITION BY d.income_cat ORDER BY {uniform_sql(seed, 'd.district_id')}, d.district_id) - 1 AS pos
      FROM d)"""


INCOME_STRATA_SPLIT_SQL = f"""
WITH {_quota_sql(SEED)}
SELECT r.district_id, r.income_cat, r.pos < q.quota AS is_test FROM r JOIN q USING (income_cat)
"""


def sampling_bias(spark: SparkSession, root: str) -> DataFrame:
    """Income-category shares overall, in the stratified test set and in the id-hash test set."""
    d = distinct_districts(spark, root).select(
        "district_id", income_category().alias("income_cat"),
        id_hash_test(F.col("district_id"), 0.2).alias("hash_test"))
    counts = d.groupBy("income_cat").agg(
        F.count(F.lit(1)).alias("n_s"), F.sum(F.col("hash_test").cast("long")).alias("h_s")).cache()
    rows = counts.collect()
    from ..operators.split import largest_remainder_quotas
    import math
    n = sum(int(r["n_s"]) for r in rows)
    t = int(math.ceil(0.2 * n - 1e-12))
    quotas = largest_remainder_quotas({r["income_cat"]: int(r["n_s"]) for r in rows}, t)
    h = sum(int(r["h_s"] or 0) for r in rows)
    qdf = spark.createDataFrame([(float(k), int(v)) for k, v in quotas.items()], "income_cat double, quota long")
    out = counts.join(F.broadcast(qdf), "income_cat").select(
        "income_cat",
        (F.col("n_s") / F.lit(float(n))).alias("overall_share"),
        (F.col("quota") / F.lit(float(t))).alias("stratified_share"),
        (F.col("h_s") / F.lit(float(h))).alias("hash_share"))
    return out.select("*",
                      (100.0 * (F.col("stratified_share") / F.col("overall_share") - 1)).alias("stratified_error_pct"),
                      (100.0 * (F.col("hash_share") / F.col("overall_share") - 1)).alias("hash_error_pct"))


SAMPLING_BIAS_SQL = f"""
WITH {_quota_sql(SEED)},
h AS (SELECT d.income_cat, sum(CAST({id_hash_test_sql('d.district_id')} AS BIGINT)) AS h_s FROM d GROUP BY 1),
x AS (SELECT q.income_cat, q.n_s, q.quota, q.t, h.h_s, (SELECT count(*) FROM d) AS n,
             sum(h.h_s) OVER () AS h_all FROM q JOIN h USING (income_cat))
SELECT income_cat, n_s / n AS overall_share, quota / t AS stratified_share, h_s / h_all AS hash_share,
       100.0 * ((quota / t) / (n_s / n) - 1) AS stratified_error_pct,
       100.0 * ((h_s / h_all) / (n_s / n) - 1) AS hash_error_pct
FROM x
"""


def district_random_split(spark: SparkSession, root: str) -> DataFrame:
    """A random fifth of the districts for tests, a fifth for validation and the rest for training, in exact numbers."""
    return random_split(read_table(spark, root, "districts", ["district_id"]), "district_id", {"test": 0.2, "valid": 0.2}, "train", SEED)


DISTRICT_RANDOM_SPLIT_SQL = f"""
WITH d AS (SELECT DISTINCT district_id FROM districts),
r AS (SELECT district_id, row_number() OVER (ORDER BY {uniform_sql(SEED, "district_id")}, district_id) AS k, count(*) OVER () // 5 AS fifth FROM d)
SELECT district_id, CASE WHEN k <= fifth THEN 'test' WHEN k <= 2 * fifth THEN 'valid' ELSE 'train' END AS part FROM r
"""
