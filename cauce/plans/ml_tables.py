"""Model jobs over the passenger, housing and shopper tables: a survival classifier and its
confusion counts, least-squares price models with residuals and ridge tuning, and k-means
shopper segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.operators import evaluation, models
from cauce.operators.cleaning import drop_incomplete
from cauce.operators.clustering import compare_cluster_counts
from cauce.operators.features import split_fraction_of
from cauce.sources.files import read_table

# --- passengers ------------------------------------------------------------------------------------

PASSENGER_NUMERIC = ["pclass", "age", "sibsp", "parch", "fare"]
PASSENGER_CATEGORICAL = ["sex", "embarked"]
PASSENGER_SEED = 7


def passenger_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts of the rule 'female passengers survive' against the survival label."""
    p = read_table(spark, root, "passengers").where(F.col("sex").isNotNull())
    rule = p.withColumn("__pred", (F.col("sex") == "female").cast("int"))
    return evaluation.confusion_matrix(rule, "survived", "__pred")


PASSENGER_CONFUSION_MATRIX_SQL = """
SELECT survived AS real, CAST(sex = 'female' AS INTEGER) AS prediccion, count(*) AS cantidad
FROM passengers WHERE sex IS NOT NULL GROUP BY 1, 2
"""


def passenger_survival_report(spark: SparkSession, root: str, train_share: float = 0.7) -> DataFrame:
    """Drop incomplete rows, split 70/30 by passenger id, fit a default logistic model on the
    training rows (categories encoded on them only) and count (actual, predicted) test pairs."""
    p = read_table(spark, root, "passengers")
    return models.classification_report(p, "survived", PASSENGER_NUMERIC, PASSENGER_CATEGORICAL, "passenger_id",
                                        train_share, PASSENGER_SEED)


# --- housing ---------------------------------------------------------------------------------------

HOUSING_FEATURES = ["avg_area_income", "avg_area_house_age", "avg_area_number_of_rooms", "area_population"]
HOUSING_LABEL = "price"
HOUSING_SEED = 11
VALIDATION_SEED = 13


def housing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Listings with the label and the four features all present."""
    h = read_table(spark, root, "housing_listings")
    return drop_incomplete(h.select("listing_id", HOUSING_LABEL, *HOUSING_FEATURES))


def housing_linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Unregularised least-squares price model: coefficients, intercept, rmse, mse and r²."""
    rows = housing_rows(spark, root)
    model = models.fit_linear(rows, HOUSING_LABEL, HOUSING_FEATURES)
    fitted = rows.withColumn("__pred", models.linear_prediction_of(model, HOUSING_FEATURES))
    m = evaluation.regression_metrics(fitted, HOUSING_LABEL, "__pred").first()
    terms = list(zip(HOUSING_FEATURES, [float(w) for w in model.coefficients.toArray()], strict=True))
    terms += [("intercept", float(model.intercept)), ("rmse", m["rmse"]), ("mse", m["mse"]), ("r2", m["r2"])]
    return spark.createDataFrame(terms, "termino string, valor double")


def housing_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Fitted price and residual (price minus fit) for every listing used by the price model."""
    rows = housing_rows(spark, root)
    model = models.fit_linear(rows, HOUSING_LABEL, HOUSING_FEATURES)
    fitted = rows.select("listing_id", HOUSING_LABEL,
                         models.linear_prediction_of(model, HOUSING_FEATURES).alias("prediccion"))
    return evaluation.residuals(fitted, HOUSING_LABEL, "prediccion")


def housing_tune_regression(spark: SparkSession, root: str, grid: tuple[float, ...] = (1000.0, 0.001),
                            train_share: float = 0.7, validation_share: float = 0.2) -> DataFrame:
    """Pick the ridge penalty from ``grid`` by validation RMSE inside the training 70%, refit on
    all training rows and score the held-out 30%.

    Both splits hash the listing id, so the choice does not depend on partitioning.
    """
    rows = housing_rows(spark, root)
    outer = split_fraction_of("listing_id", HOUSING_SEED)
    train, test = rows.where(outer < F.lit(train_share)), rows.where(outer >= F.lit(train_share))
    reg, rmse_valid, final = models.tune_ridge(train, HOUSING_LABEL, HOUSING_FEATURES, list(grid), "listing_id",
                                               validation_share, VALIDATION_SEED)
    scored = test.withColumn("__pred", models.linear_prediction_of(final, HOUSING_FEATURES))
    m = scored.agg(F.sqrt(F.avg((F.col(HOUSING_LABEL) - F.col("__pred")) ** 2)).alias("rmse"),
                   F.count(F.lit(1)).alias("n")).first()
    return spark.createDataFrame([(float(reg), float(rmse_valid), m["rmse"], int(m["n"]))],
                                 "reg_param double, rmse_validacion double, rmse_test double, n_test long")


# --- shoppers --------------------------------------------------------------------------------------

SHOPPER_FEATURES = ["annual_income", "spending_score"]
SHOPPER_SEED = 5


def segment_shoppers(spark: SparkSession, root: str, k: int = 5, train_share: float = 0.7) -> DataFrame:
    """Cluster 70% of shoppers on income and spending score (unscaled), assign the other 30% to the
    nearest centre, and count each cluster. Clusters are numbered by centre income, then score."""
    shoppers = read_table(spark, root, "mall_shoppers")
    centres, counts = models.segment_customers(shoppers, SHOPPER_FEATURES, "customer_id", k, train_share, SHOPPER_SEED)
    got = {r["cluster"]: (r["n_train"], r["n_test"]) for r in counts.collect()}
    rows = [(i, float(c[0]), float(c[1]), int(got.get(i, (0, 0))[0]), int(got.get(i, (0, 0))[1]))
            for i, c in enumerate(centres)]
    return spark.createDataFrame(
        rows, "cluster int, centro_ingreso double, centro_puntaje double, n_train long, n_test long")


def shopper_cluster_count(spark: SparkSession, root: str) -> DataFrame:
    """Cost and mean silhouette of grouping all shoppers by income and spending score into two to ten
    clusters, to choose the number of groups."""
    found = compare_cluster_counts(read_table(spark, root, "mall_shoppers"), SHOPPER_FEATURES, range(2, 11))
    return found.select("k", F.col("cost").alias("costo"), F.col("silhouette").alias("silueta"))


HOUSING_SCHEMA_TYPES = {"listing_id": "long", "avg_area_income": "double", "avg_area_house_age": "double",
                        "avg_area_number_of_rooms": "double", "avg_area_number_of_bedrooms": "double",
                        "area_population": "double", "price": "double", "address": "string"}


def housing_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the listings as comma CSV with header to a new folder and read them back with types
    inferred from the text; quoted two-line addresses come back whole (multi-line reading).

    The inferred types are checked (whole numbers for the id, doubles for the measures, text for
    the address) before the columns are cast to the table's types.
    """
    from cauce.session import fresh_folder
    from cauce.sources.files import read_csv_inferred, write_csv

    target = fresh_folder(spark, "housing-csv")
    write_csv(read_table(spark, root, "housing_listings"), target, sep=",")
    back = read_csv_inferred(spark, target, sep=",", multiline=True)
    kinds = dict(back.dtypes)
    wrong = [c for c, t in HOUSING_SCHEMA_TYPES.items()
             if kinds.get(c) not in ({"int", "bigint"} if t == "long" else {"double"} if t == "double" else {"string"})]
    if wrong:
        raise ValueError(f"inferred types do not hold the values of {wrong}: {kinds}")
    return back.select(*[F.col(c).cast(t).alias(c) for c, t in HOUSING_SCHEMA_TYPES.items()])


HOUSING_CSV_ROUNDTRIP_SQL = "SELECT * FROM housing_listings"


SHOPPER_MEASURES = ["age", "annual_income", "spending_score"]


def shopper_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, interpolated quartiles and maximum of the shopper
    measures (age, income, spending score), read before choosing the clustering features."""
    from cauce.operators.profiling import describe_numeric

    return describe_numeric(read_table(spark, root, "mall_shoppers"), SHOPPER_MEASURES)


SHOPPER_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS columna, count({c}) AS n, avg({c}) AS media, stddev_samp({c}) AS desv, "
    f"CAST(min({c}) AS DOUBLE) AS minimo, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS mediana, "
    f"quantile_cont({c}, 0.75) AS q3, CAST(max({c}) AS DOUBLE) AS maximo FROM mall_shoppers"
    for c in SHOPPER_MEASURES)
