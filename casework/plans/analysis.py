"""Analytical jobs over the decoded case rows: distributions, approximate counts, the incremental cube
refresh, the whole decode job, office-rate shrinkage and two learned models.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions import labels as L
from casework.functions.codes import code
from casework.operators import cube as C
from casework.operators import decode as D
from casework.operators import statutes as S
from casework.operators.dedupe import one_row_per_case
from casework.operators.merge import fan_out
from casework.operators.schema import cast_by_rule
from casework.operators.small import among, bounded_values
from casework.plans import base
from casework.plans.dashboard import CASE_CUBE_SQL
from casework.plans.loads import DEFAULT_CUTOFF, case_store, cases_with_events, merged_sources
from casework.plans.sqltext import CASE_ROWS_CTE, code_sql, offense_category_sql
from casework.plans.statutes import dictionary
from casework.sources import store
from casework.sources.tables import read_table

KEYS = ["usscidn", "fiscal_year"]


# ---------------------------------------------------------------- distributions

def sentence_length_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prison months by offence category and year: count, mean, median and 90th percentile.

    Exact percentiles with linear interpolation; the aggregation buffer holds one count per distinct
    month value, so a large group costs memory in its number of distinct values only.
    """
    rows = base.case_rows(spark, base_dir).select(
        "fiscal_year", L.offense_category("offguide").alias("offense_category"), code("senttot0").alias("months")
    ).filter(F.col("months").isNotNull())
    return rows.groupBy("offense_category", "fiscal_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_cases"),
        F.avg("months").alias("mean_months"),
        F.percentile("months", 0.5).alias("median_months"),
        F.percentile("months", 0.9).alias("p90_months"),
    )


SENTENCE_LENGTH_SUMMARY_SQL = "WITH " + CASE_ROWS_CTE + f""",
m AS (SELECT fiscal_year, {offense_category_sql('offguide')} AS offense_category, {code_sql('senttot0')} AS months FROM case_rows)
SELECT offense_category, fiscal_year, CAST(count(*) AS BIGINT) AS n_cases, avg(months) AS mean_months,
       quantile_cont(months, 0.5) AS median_months, quantile_cont(months, 0.9) AS p90_months
FROM m WHERE months IS NOT NULL GROUP BY 1, 2"""


def approx_distinct_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct persons per state and year.

    Case rows are unique per person and year, so counting the rows with an identifier is exact and needs no sketch.
    """
    rows = D.decode_office(base.case_rows(spark, base_dir), base.offices(spark, base_dir))
    persons = F.count("usscidn").cast("double").alias("n_persons_est")
    return rows.groupBy("state_name", "fiscal_year").agg(persons)


def approx_age_quartiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate age quartiles per offence category (values present in the data).

    `percentile_approx` keeps a bounded summary per group; rank error is at most n / accuracy.
    """
    rows = base.case_rows(spark, base_dir).select(
        L.offense_category("offguide").alias("offense_category"), code("age").alias("age")
    ).filter(F.col("age").isNotNull())
    q = rows.groupBy("offense_category").agg(F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select("offense_category", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["q1", "median", "q3"])])


# ---------------------------------------------------------------- incremental cube

def cube_for_years(spark: SparkSession, base_dir: str, records: DataFrame) -> DataFrame:
    return C.build_cube(base.decode_for_cube(spark, base_dir, one_row_per_case(records)))


def refresh_cube_years(spark: SparkSession, base_dir: str, records: DataFrame, batch: DataFrame, root: str) -> list:
    """Rebuild the cube below `root` for the fiscal years present in `batch`, from all `records` of those years.

    A case row is chosen within its (usscidn, fiscal_year), so a year's cube depends only on that year's
    rows. The rebuilt years switch at once; the other years' files are left as they are. Returns the refreshed years.
    """
    touched = bounded_values(batch, "fiscal_year")
    if touched:
        rebuilt = cube_for_years(spark, base_dir, records.filter(among("fiscal_year", touched)))
        store.replace_parts(rebuilt, root, "case_cube", "fiscal_year")
    return touched


def cube_year_refresh(
    spark: SparkSession, base_dir: str, cutoff: str = DEFAULT_CUTOFF, store_dir: str | None = None
) -> DataFrame:
    """Cube of the rows delivered before `cutoff`, refreshed with the later delivery (touched years only)."""
    records = read_table(spark, base_dir, "case_records")
    t = F.to_timestamp_ntz(F.lit(cutoff))
    root = store.run_dir(spark, store_dir, "cube_refresh")
    before = records.filter(F.col("delivered_at") < t)
    refresh_cube_years(spark, base_dir, before, before, root)
    refresh_cube_years(spark, base_dir, records, records.filter(F.col("delivered_at") >= t), root)
    cube = store.read_parts(spark, root, "case_cube")
    return (cube_for_years(spark, base_dir, records) if cube is None else cube).select(*C.CUBE_DIMENSIONS, *C.FLAGS, "total_count")


CUBE_YEAR_REFRESH_SQL = CASE_CUBE_SQL


# ---------------------------------------------------------------- whole decode job

def decode_and_match_cases(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merged cases (supplement, events) decoded through all code lists and the office table, labelled,
    flagged and matched to the statute dictionary; written as the decoded case table.

    Each row is matched on its own statutes, inside the row: rows without an identifier take part, and no join or
    second read of the cases is needed.
    """
    titles = dictionary(spark, base_dir)

    def decoded_and_matched(rows: DataFrame) -> DataFrame:
        decoded = base.decode_all(spark, base_dir, fan_out(rows))
        decoded = D.origin_labels(D.sentence_labels(decoded)).withColumn("age", code("age"))
        decoded = cast_by_rule(decoded, [c for c in decoded.columns if c.endswith("_crim_hist")])
        return S.match_in_row(decoded, titles)

    merged = cases_with_events(spark, base_dir, merged_sources(spark, base_dir))
    path = store.publish(merged, store.store_root(spark, store_dir), "decoded_case_table", partition_by=["fiscal_year"],
                         finish=decoded_and_matched)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- office-rate shrinkage

def office_counts(decoded: DataFrame) -> DataFrame:
    """Per known (state, office): cases with a known flag and supervised-release cases."""
    known = decoded.filter("supervised_release_flag is not null and state_name is not null and po_office is not null")
    return known.groupBy("state_name", "po_office").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_cases"),
        F.sum("supervised_release_flag").cast("bigint").alias("n_supervised"),
    )


def fit_prior(counts: DataFrame, max_iter: int = 100, tol: float = 1e-9) -> tuple[float, float, int]:
    """Shared prior over office rates: mean mu and between-office variance tau2, fitted iteratively.

    Each office's rate p_i = k_i / n_i has sampling variance v_i = mu (1 - mu) / n_i around its true
    rate, and true rates spread with variance tau2 around mu. Each step reweights offices by
    1 / (tau2 + v_i), updates mu as the weighted mean and tau2 as the weighted excess of the squared
    deviations over the sampling variance, until both stop moving. A step is one aggregation over the
    per-office table (one row per office) returning six sums; the case rows are never revisited.
    """
    first = counts.agg(F.sum("n_supervised").alias("k"), F.sum("n_cases").alias("n")).collect()[0]
    mu = float(first["k"] or 0) / float(first["n"]) if first["n"] else 0.0
    tau2 = 0.0
    rate = F.col("n_supervised") / F.col("n_cases")
    for it in range(1, max_iter + 1):
        v = F.lit(mu * (1 - mu)) / F.col("n_cases")
        w = F.lit(1.0) / (F.lit(tau2) + v) if (tau2 > 0 or mu * (1 - mu) > 0) else F.col("n_cases").cast("double")
        r = counts.agg(
            F.sum(w).alias("sw"), F.sum(w * rate).alias("swp"), F.sum(w * w).alias("sw2"),
            F.sum(w * w * rate).alias("sw2p"), F.sum(w * w * rate * rate).alias("sw2pp"), F.sum(w * w * v).alias("sw2v"),
        ).collect()[0]
        new_mu = r["swp"] / r["sw"]
        excess = r["sw2pp"] - 2 * new_mu * r["sw2p"] + new_mu * new_mu * r["sw2"] - r["sw2v"]
        new_tau2 = max(0.0, excess / r["sw2"])
        done = abs(new_mu - mu) < tol and abs(new_tau2 - tau2) < tol
        mu, tau2 = new_mu, new_tau2
        if done:
            return mu, tau2, it
    return mu, tau2, max_iter


def office_rate_shrinkage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supervised-release rate per probation office, raw and shrunk toward a prior fitted over offices.

    shrunk = (1 - B) raw + B mu with B = v / (v + tau2): small offices (large sampling variance v) move
    most toward the shared mean, large offices keep nearly their own rate; with no spread between
    offices (tau2 = 0) every office gets the shared mean.
    """
    counts = office_counts(base.decoded_cases(spark, base_dir)).persist()
    mu, tau2, iterations = fit_prior(counts)
    raw = F.col("n_supervised") / F.col("n_cases")
    v = F.lit(mu * (1 - mu)) / F.col("n_cases")
    weight = F.when(v + F.lit(tau2) > 0, v / (v + F.lit(tau2))).otherwise(F.lit(1.0))
    return counts.select(
        "state_name", "po_office", "n_cases", "n_supervised",
        raw.alias("raw_rate"),
        ((F.lit(1.0) - weight) * raw + weight * F.lit(mu)).alias("shrunk_rate"),
        F.lit(mu).alias("prior_mean"),
        F.lit(tau2).alias("prior_variance"),
        F.lit(iterations).alias("iterations"),
    )


# ---------------------------------------------------------------- learned models

# Case columns used as categorical features; the label and columns that reveal it (suprdum, suprel,
# supermax, supermin, probatn) and race, sex and Hispanic origin are never features.
CATEGORICAL_FEATURES = ["offense_category", "offguide", "sentimp", "district", "neweduc", "newcit", "combdrg2", "sentrnge", "offtypsb"]
NUMERIC_FEATURES = ["senttot0", "age", "totchpts", "crimpts", "numdepen", "timeserv"]
LABEL = "supervised_release_flag"


def model_features(decoded: DataFrame) -> DataFrame:
    """Model input: categorical codes as text ('NA' when missing), numbers with a missing indicator."""
    cols = {f"cat_{c}": F.coalesce(code(c).cast("string") if c != "offense_category" else F.col(c), F.lit("NA"))
            for c in CATEGORICAL_FEATURES}
    for c in NUMERIC_FEATURES:
        v = code(c).cast("double")
        cols[f"num_{c}"] = F.coalesce(F.log1p(F.greatest(v, F.lit(0.0))), F.lit(0.0))
        cols[f"miss_{c}"] = v.isNull().cast("double")
    return decoded.withColumns(cols)


def _pipeline(label: str, categorical: list[str], numeric: list[str]) -> Pipeline:
    """Index and one-hot encode the categorical columns, assemble with the numeric ones, fit a logistic model."""
    idx = [StringIndexer(inputCols=categorical, outputCols=[c + "_i" for c in categorical], handleInvalid="keep")]
    ohe = OneHotEncoder(inputCols=[c + "_i" for c in categorical], outputCols=[c + "_v" for c in categorical], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[c + "_v" for c in categorical] + numeric, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.001, elasticNetParam=0.0)
    return Pipeline(stages=[*idx, ohe, vec, lr])


def supervised_release_model(
    spark: SparkSession, base_dir: str, train_to: int = 2024, score_year: int = 2025, store_dir: str | None = None
) -> DataFrame:
    """Train a logistic model of supervised release on years up to `train_to`; score `score_year`.

    The fitted pipeline is saved under the store root together with its training years. Output: one
    row per scored case with the probability of supervised release.
    """
    # the feature table is read by every pass of the fit (indexing, encoding, each optimiser step):
    # kept for the duration of the job, released at the end
    rows = model_features(base.decoded_cases(spark, base_dir)).filter(F.col(LABEL).isNotNull())
    rows = rows.select("usscidn", "fiscal_year", LABEL, *[c for c in rows.columns if c.startswith(("cat_", "num_", "miss_"))]).persist()
    cats = [f"cat_{c}" for c in CATEGORICAL_FEATURES]
    nums = [f"num_{c}" for c in NUMERIC_FEATURES] + [f"miss_{c}" for c in NUMERIC_FEATURES]
    train = rows.filter(F.col("fiscal_year") <= train_to).withColumn("label", F.col(LABEL).cast("double"))
    model = _pipeline("label", cats, nums).fit(train)
    root = store.run_dir(spark, store_dir, "supervised_release_model")
    model.save(f"{root}/model")
    years = bounded_values(train, "fiscal_year")
    meta = json.dumps({"train_years": years, "score_year": score_year, "label": LABEL})
    spark.createDataFrame([(meta,)], "meta STRING").coalesce(1).write.text(f"{root}/training")
    scored = model.transform(rows.filter(F.col("fiscal_year") == score_year)).select(
        "usscidn", "fiscal_year", vector_to_array("probability")[1].alias("probability")
    )
    path = store.publish(scored, root, "scores")
    rows.unpersist()
    return spark.read.parquet(path)


def probation_model_by_offense(
    spark: SparkSession, base_dir: str, score_year: int | None = None
) -> DataFrame:
    """Probation chances learned per offence category and district from past years; per district of the
    latest year, observed probation sentences against the number the model predicts.

    The model is a logistic regression with additive offence-category and district effects, fitted on
    all years before the scored year. Output per district: cases, observed, expected, their ratio, a
    z-score and whether the district sentences to probation more than predicted (z > 2).
    """
    decoded = base.decoded_cases(spark, base_dir).select(
        "fiscal_year", "district", "probation_sentence_flag",
        F.coalesce(code("district").cast("string"), F.lit("NA")).alias("cat_district"),
        F.col("offense_category").alias("cat_offense"),
    ).persist()
    if score_year is None:
        score_year = decoded.agg(F.max("fiscal_year")).collect()[0][0]
    label = "probation_sentence_flag"
    train = decoded.filter(F.col("fiscal_year") < score_year).withColumn("label", F.col(label).cast("double"))
    model = _pipeline("label", ["cat_offense", "cat_district"], []).fit(train)
    scored = model.transform(decoded.filter(F.col("fiscal_year") == score_year)).withColumn(
        "_p", vector_to_array("probability")[1]
    )
    per_district = scored.groupBy(code("district").alias("district")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_cases"),
        F.sum(label).cast("bigint").alias("observed"),
        F.sum("_p").alias("expected"),
        F.sum(F.col("_p") * (1 - F.col("_p"))).alias("_var"),
    ).persist()
    per_district.count()
    decoded.unpersist()
    return per_district.select(
        "district", F.lit(score_year).alias("fiscal_year"), "n_cases", "observed", "expected",
        F.try_divide(F.col("observed"), F.col("expected")).alias("ratio"),
        F.try_divide(F.col("observed") - F.col("expected"), F.sqrt("_var")).alias("z_score"),
        (F.try_divide(F.col("observed") - F.col("expected"), F.sqrt("_var")) > 2).alias("more_than_predicted"),
    )


# ---------------------------------------------------------------- supervised-release terms

def supervised_release_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length of the supervised-release term (suprel, months) by offence category and year.

    Over case rows sentenced to supervised release (flag 1) whose term is known: number of cases, mean,
    median and 90th percentile of the term, and the share with a term of five years or more.
    """
    rows = D.decode_flags(base.case_rows(spark, base_dir)).select(
        "fiscal_year", L.offense_category("offguide").alias("offense_category"), code("suprel").alias("term"),
        "supervised_release_flag",
    ).filter((F.col("supervised_release_flag") == 1) & F.col("term").isNotNull())
    return rows.groupBy("offense_category", "fiscal_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_cases"),
        F.avg("term").alias("mean_term_months"),
        F.percentile("term", 0.5).alias("median_term_months"),
        F.percentile("term", 0.9).alias("p90_term_months"),
        F.avg((F.col("term") >= 60).cast("double")).alias("share_five_years_or_more"),
    )


SUPERVISED_RELEASE_TERMS_SQL = "WITH " + CASE_ROWS_CTE + f""",
m AS (SELECT fiscal_year, {offense_category_sql('offguide')} AS offense_category, {code_sql('suprel')} AS term
      FROM case_rows WHERE {code_sql('suprdum')} = 1)
SELECT offense_category, fiscal_year, CAST(count(*) AS BIGINT) AS n_cases, avg(term) AS mean_term_months,
       quantile_cont(term, 0.5) AS median_term_months, quantile_cont(term, 0.9) AS p90_term_months,
       avg(CASE WHEN term >= 60 THEN 1.0 ELSE 0.0 END) AS share_five_years_or_more
FROM m WHERE term IS NOT NULL GROUP BY 1, 2"""


# ---------------------------------------------------------------- criminal-history categories

# Criminal history category from total criminal-history points (upper bound of each band, inclusive).
HISTORY_CATEGORIES = [("I", 1), ("II", 3), ("III", 6), ("IV", 9), ("V", 12)]
TOP_HISTORY_CATEGORY = "VI"


def history_category(points: F.Column) -> F.Column:
    """Category I-VI from total points (0-1, 2-3, 4-6, 7-9, 10-12, 13 or more); NULL points give NULL."""
    expr = None
    for name, upper in HISTORY_CATEGORIES:
        expr = F.when(points <= upper, F.lit(name)) if expr is None else expr.when(points <= upper, F.lit(name))
    return F.when(points.isNotNull(), expr.otherwise(F.lit(TOP_HISTORY_CATEGORY)))


def history_category_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supervised-release and probation rates by criminal history category and offence category.

    Case rows are grouped by the category derived from total criminal-history points (NULL when the
    points are unknown) and the offence category; sums and both rates per group.
    """
    rows = D.decode_flags(base.case_rows(spark, base_dir)).select(
        history_category(code("totchpts")).alias("history_category"),
        L.offense_category("offguide").alias("offense_category"),
        "supervised_release_flag", "probation_sentence_flag",
    )
    agg = rows.groupBy("history_category", "offense_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_cases"),
        F.coalesce(F.sum("supervised_release_flag"), F.lit(0)).cast("bigint").alias("supervised_release_flag"),
        F.coalesce(F.sum("probation_sentence_flag"), F.lit(0)).cast("bigint").alias("probation_sentence_flag"),
    )
    return agg.select(
        "history_category", "offense_category", "n_cases", "supervised_release_flag", "probation_sentence_flag",
        F.try_divide(F.col("supervised_release_flag").cast("double"), F.col("n_cases").cast("double")).alias("supervised_release_rate"),
        F.try_divide(F.col("probation_sentence_flag").cast("double"), F.col("n_cases").cast("double")).alias("probation_rate"),
    )


HISTORY_CATEGORY_RATES_SQL = "WITH " + CASE_ROWS_CTE + f""",
h AS (SELECT {code_sql('totchpts')} AS pts, {offense_category_sql('offguide')} AS offense_category,
             CASE WHEN {code_sql('suprdum')} IS NULL THEN NULL WHEN {code_sql('suprdum')} = 1 THEN 1 ELSE 0 END AS s,
             CASE WHEN coalesce({code_sql('senttot0')} = 0, false) OR coalesce({code_sql('sentimp')} IN (3, 4), false) THEN 1 ELSE 0 END AS p
      FROM case_rows),
g AS (SELECT CASE WHEN pts IS NULL THEN NULL WHEN pts <= 1 THEN 'I' WHEN pts <= 3 THEN 'II' WHEN pts <= 6 THEN 'III'
                  WHEN pts <= 9 THEN 'IV' WHEN pts <= 12 THEN 'V' ELSE 'VI' END AS history_category,
             offense_category, CAST(count(*) AS BIGINT) AS n_cases,
             CAST(coalesce(sum(s), 0) AS BIGINT) AS supervised_release_flag, CAST(coalesce(sum(p), 0) AS BIGINT) AS probation_sentence_flag
      FROM h GROUP BY 1, 2)
SELECT *, supervised_release_flag / n_cases AS supervised_release_rate, probation_sentence_flag / n_cases AS probation_rate FROM g"""
