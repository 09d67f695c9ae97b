"""Segmentation jobs: customers by recency, frequency and spend; products
by demand; countries by service features.  Each composite run returns its
main table and the side tables (elbow, silhouette, profile, Ward tree,
agreement, keywords, members)."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import clustering as K
from tillroll.operators import sales
from tillroll.plans.inputs import clean_lines
from tillroll.session import cut_lineage, write_tables
from tillroll.sources.raw import read_segment_names

RFM = ["recency", "frequency", "monetary"]
SCALED_RFM = [f"s_{c}" for c in RFM]
COUNTRY_FEATURES = [
    "total_revenue",
    "num_orders",
    "num_customers",
    "cancellation_rate",
    "avg_basket_value",
    "product_diversity",
]
SCALED_COUNTRY = [f"s_{c}" for c in COUNTRY_FEATURES]
CUSTOMER_K = 4
PRODUCT_K = 3
COUNTRY_K = 3
ELBOW_KS = list(range(1, 11))
SILHOUETTE_KS = list(range(2, 10))


# -- customers ------------------------------------------------------------------


def customer_zscores(clean: DataFrame) -> DataFrame:
    """Customer RFM anchored at the latest sale, with z scores and the kept flag."""
    rfm = cut_lineage(sales.rfm(clean.where(F.col("quantity") > 0), "customer_id", 0), "customers")
    return K.zscore_filter(rfm, RFM)


def customer_points(clean: DataFrame) -> DataFrame:
    """Kept customers with unscaled and standardized RFM, materialized once."""
    kept = customer_zscores(clean).where("kept").select("customer_id", *RFM)
    return cut_lineage(K.standardize(cut_lineage(kept, "customers"), RFM))


@dataclass
class SegmentationRun:
    table: DataFrame
    elbow: DataFrame | None = None
    silhouette: DataFrame | None = None
    profile: DataFrame | None = None
    ward: DataFrame | None = None
    dendrogram: DataFrame | None = None
    ari: DataFrame | None = None
    extra: dict = field(default_factory=dict)


def customer_segments(clean: DataFrame, k: int = CUSTOMER_K, side_tables: bool = True) -> SegmentationRun:
    points = customer_points(clean)
    models = K.kmeans_sweep(points, SCALED_RFM, ELBOW_KS) if side_tables else {}
    if k in models:
        km = K.assign_with_model(points, SCALED_RFM, models[k])
    else:
        km = K.kmeans_assign(points, SCALED_RFM, k)
    km = cut_lineage(km)
    merges = cut_lineage(K.ward_merges(points, SCALED_RFM, "customer_id"))
    ward = K.ward_assign(merges, points, "customer_id", k)
    pcs = K.pca_projection(points, SCALED_RFM, "customer_id")
    table = (
        km.select("customer_id", *RFM, F.col("label").alias("kmeans_label"))
        .join(ward.withColumnRenamed("label", "ward_label"), "customer_id")
        .join(pcs.select("customer_id", "pc1", "pc2"), "customer_id")
    )
    table = cut_lineage(table, "segments")
    run = SegmentationRun(table=table, ward=merges)
    if side_tables:
        run.elbow = K.kmeans_elbow(points, SCALED_RFM, ELBOW_KS, models)
        run.silhouette = K.select_k(points, SCALED_RFM, "customer_id", SILHOUETTE_KS, models)
        run.profile = K.cluster_profile(table, "kmeans_label", RFM)
        run.dendrogram = K.dendrogram_table(merges)
        run.ari = K.adjusted_rand_index(table, "kmeans_label", "ward_label")
    return run


def write_side_tables(run: SegmentationRun, name: str) -> dict[str, DataFrame]:
    """Writes what a segmentation is judged by: elbow, silhouette, profile, and what else the run has."""
    names = ("elbow", "silhouette", "profile", "ward", "dendrogram", "ari")
    tables = {n: getattr(run, n) for n in names if getattr(run, n) is not None}
    return write_tables(tables | run.extra, name)


def customer_segments_job(spark: SparkSession, root: str) -> DataFrame:
    """Segmented customers; the tables that explain the segments are written beside them."""
    run = customer_segments(clean_lines(spark, root))
    write_side_tables(run, "customer-segments")
    return run.table


def zscore_filter_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_zscores(clean_lines(spark, root)).select(
        "customer_id", *RFM, *[f"z_{c}" for c in RFM], "kept"
    )


def kmeans_elbow_job(spark: SparkSession, root: str) -> DataFrame:
    return K.kmeans_elbow(customer_points(clean_lines(spark, root)), SCALED_RFM, ELBOW_KS)


def _customer_kmeans(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    points = customer_points(clean_lines(spark, root))
    return points, cut_lineage(K.kmeans_assign(points, SCALED_RFM, CUSTOMER_K))


def kmeans_assign_job(spark: SparkSession, root: str) -> DataFrame:
    return _customer_kmeans(spark, root)[1].select("customer_id", "label", "distance")


def silhouette_job(spark: SparkSession, root: str) -> DataFrame:
    _, km = _customer_kmeans(spark, root)
    return K.silhouette(km, SCALED_RFM, "customer_id")


def sampled_silhouette_job(spark: SparkSession, root: str) -> DataFrame:
    _, km = _customer_kmeans(spark, root)
    return K.sampled_silhouette(km, SCALED_RFM, "customer_id", 5000)


def select_k_job(spark: SparkSession, root: str) -> DataFrame:
    return K.select_k(customer_points(clean_lines(spark, root)), SCALED_RFM, "customer_id", SILHOUETTE_KS)


def ward_linkage_job(spark: SparkSession, root: str) -> DataFrame:
    return K.ward_merges(customer_points(clean_lines(spark, root)), SCALED_RFM, "customer_id")


def dendrogram_table_job(spark: SparkSession, root: str) -> DataFrame:
    merges = K.ward_merges(customer_points(clean_lines(spark, root)), SCALED_RFM, "customer_id")
    return K.dendrogram_table(cut_lineage(merges))


def ward_assign_job(spark: SparkSession, root: str) -> DataFrame:
    points = customer_points(clean_lines(spark, root))
    merges = cut_lineage(K.ward_merges(points, SCALED_RFM, "customer_id"))
    return K.ward_assign(merges, points, "customer_id", CUSTOMER_K)


def pca_projection_job(spark: SparkSession, root: str) -> DataFrame:
    return K.pca_projection(customer_points(clean_lines(spark, root)), SCALED_RFM, "customer_id")


def cluster_profile_job(spark: SparkSession, root: str) -> DataFrame:
    _, km = _customer_kmeans(spark, root)
    return K.cluster_profile(km, "label", RFM)


def adjusted_rand_index_job(spark: SparkSession, root: str) -> DataFrame:
    table = customer_segments(clean_lines(spark, root), side_tables=False).table
    return K.adjusted_rand_index(table, "kmeans_label", "ward_label")


def segment_labels_job(spark: SparkSession, root: str) -> DataFrame:
    _, km = _customer_kmeans(spark, root)
    profile = K.cluster_profile(km, "label", RFM)
    return K.segment_labels(profile, read_segment_names(spark, root), "customer")


# -- products -------------------------------------------------------------------


def product_points(clean: DataFrame) -> DataFrame:
    return cut_lineage(K.standardize(cut_lineage(sales.product_rfm(clean), "products"), RFM))


def product_demand_tiers(clean: DataFrame, k: int = PRODUCT_K, side_tables: bool = True) -> SegmentationRun:
    points = product_points(clean)
    models = K.kmeans_sweep(points, SCALED_RFM, ELBOW_KS) if side_tables else {}
    km = K.assign_with_model(points, SCALED_RFM, models[k]) if k in models else K.kmeans_assign(points, SCALED_RFM, k)
    km = cut_lineage(km)
    pcs = K.pca_projection(points, SCALED_RFM, "description")
    table = km.select("description", *RFM, "label").join(pcs.select("description", "pc1", "pc2"), "description")
    table = cut_lineage(table, "tiers")
    run = SegmentationRun(table=table)
    if side_tables:
        run.elbow = K.kmeans_elbow(points, SCALED_RFM, ELBOW_KS, models)
        run.silhouette = K.select_k(points, SCALED_RFM, "description", SILHOUETTE_KS, models)
        run.profile = K.cluster_profile(table, "label", RFM)
        run.extra["keywords"] = K.cluster_keywords(table)
    return run


def product_demand_tiers_job(spark: SparkSession, root: str) -> DataFrame:
    """Products with their tier; the tables that explain the tiers are written beside them."""
    run = product_demand_tiers(clean_lines(spark, root))
    write_side_tables(run, "product-tiers")
    return run.table


def standardize_job(spark: SparkSession, root: str) -> DataFrame:
    return product_points(clean_lines(spark, root)).select("description", *SCALED_RFM)


def cluster_keywords_job(spark: SparkSession, root: str) -> DataFrame:
    table = product_demand_tiers(clean_lines(spark, root), side_tables=False).table
    return K.cluster_keywords(table)


# -- countries ------------------------------------------------------------------


def country_points(clean: DataFrame) -> DataFrame:
    feats = cut_lineage(sales.country_service_features(clean), "countries")
    return cut_lineage(K.standardize(feats, COUNTRY_FEATURES))


def country_service_tiers(clean: DataFrame, k: int = COUNTRY_K, side_tables: bool = True) -> SegmentationRun:
    points = country_points(clean)
    n = points.count()
    ks = list(range(1, min(10, n - 1) + 1))
    models = K.kmeans_sweep(points, SCALED_COUNTRY, ks) if side_tables else {}
    km = (
        K.assign_with_model(points, SCALED_COUNTRY, models[k])
        if k in models
        else K.kmeans_assign(points, SCALED_COUNTRY, k)
    )
    km = cut_lineage(km)
    merges = cut_lineage(K.ward_merges(points, SCALED_COUNTRY, "country"))
    ward = K.ward_assign(merges, points, "country", k)
    pcs = K.pca_projection(points, SCALED_COUNTRY, "country")
    base = [
        "country", "total_revenue", "num_orders", "num_customers", "num_cancellations",
        "total_rows", "product_diversity", "cancellation_rate", "avg_basket_value",
    ]
    table = (
        km.select(*base, F.col("label").alias("kmeans_label"))
        .join(ward.withColumnRenamed("label", "ward_label"), "country")
        .join(pcs.select("country", "pc1", "pc2"), "country")
    )
    table = cut_lineage(table, "segments")
    run = SegmentationRun(table=table, ward=merges)
    if side_tables:
        run.elbow = K.kmeans_elbow(points, SCALED_COUNTRY, ks, models)
        run.silhouette = K.select_k(points, SCALED_COUNTRY, "country", [x for x in ks if x >= 2], models)
        run.profile = K.cluster_profile(table, "kmeans_label", COUNTRY_FEATURES)
        run.ari = K.adjusted_rand_index(table, "kmeans_label", "ward_label")
        run.extra["members"] = K.cluster_members(table, "kmeans_label", "country")
    return run


def country_service_tiers_job(spark: SparkSession, root: str) -> DataFrame:
    """Countries with their tier; the tables that explain the tiers are written beside them."""
    run = country_service_tiers(clean_lines(spark, root))
    write_side_tables(run, "country-tiers")
    return run.table


def cluster_members_job(spark: SparkSession, root: str) -> DataFrame:
    points = country_points(clean_lines(spark, root))
    return K.cluster_members(K.kmeans_assign(points, SCALED_COUNTRY, COUNTRY_K), "label", "country")


# -- both kinds of tiers ----------------------------------------------------------


def tier_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Features, size and name of each product and country tier."""
    clean, names = clean_lines(spark, root), read_segment_names(spark, root)
    products = cut_lineage(K.kmeans_assign(product_points(clean), SCALED_RFM, PRODUCT_K))
    countries = cut_lineage(K.kmeans_assign(country_points(clean), SCALED_COUNTRY, COUNTRY_K))
    return K.tier_profiles(products, "label", RFM, "monetary", names, "product").unionByName(
        K.tier_profiles(countries, "label", COUNTRY_FEATURES, "total_revenue", names, "country")
    )


def _k_figures(points: DataFrame, feats, id_col: str, entity: str, ks, scored) -> DataFrame:
    models = K.kmeans_sweep(points, feats, ks)
    scores = K.select_k(points, feats, id_col, scored, models)
    return K.kmeans_elbow(points, feats, ks, models).join(scores, "k", "left").select(
        F.lit(entity).alias("entity"), "k", "wcss", "score", F.coalesce("is_best", F.lit(False)).alias("is_best")
    )


def tier_k_choice_job(spark: SparkSession, root: str) -> DataFrame:
    """Elbow and silhouette of the product and country clusterings by number of tiers."""
    clean = clean_lines(spark, root)
    countries = country_points(clean)
    ks = range(1, min(10, countries.count() - 1) + 1)
    return _k_figures(product_points(clean), SCALED_RFM, "description", "product", ELBOW_KS, SILHOUETTE_KS).unionByName(
        _k_figures(countries, SCALED_COUNTRY, "country", "country", ks, ks[1:])
    )
