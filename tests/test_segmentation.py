"""The tables that a segmentation writes beside its result."""

from pyspark.sql import functions as F

from tillroll.plans import segmentation
from tillroll.plans.inputs import clean_lines


def test_country_tiers_come_with_their_tables(spark, data_root):
    run = segmentation.country_service_tiers(clean_lines(spark, data_root))
    tables = segmentation.write_side_tables(run, "country-tiers")
    n = run.table.count()
    assert set(tables) == {"elbow", "silhouette", "profile", "ward", "ari", "members"}
    assert [r.k for r in tables["elbow"].orderBy("k").collect()] == list(range(1, min(10, n - 1) + 1))
    assert tables["silhouette"].where("is_best").count() == 1
    assert tables["ward"].count() == n - 1
    assert -1 <= tables["ari"].first().ari <= 1
    assert tables["members"].agg(F.sum("size")).first()[0] == n
