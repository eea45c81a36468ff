"""Tests for the held-out performance of the mistaken-vendor and trashed-group models."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakecull.queries import scores
from lakecull.queries.defaults import default_request
from lakecull.scoring.cross_fit import FeatureColumns, cross_fit
from lakecull.scoring.registry_models import score_later_import, score_mistaken_vendors
from tests import brute_force
from tests.comparing import assert_same_rows, mark_slow
from tests.registries import read_registry, make_upload_rows, vendor


def area_under_roc(scored_pdf: pd.DataFrame, label_col: str) -> float:
    is_positive = scored_pdf[label_col].astype(bool)
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (
        scored_pdf.score.rank()[is_positive].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


@pytest.mark.parametrize("size", ["supplied", *mark_slow("large")])
@pytest.mark.parametrize(
    ("query", "label", "least_area"),
    [
        (scores.score_mistaken_vendors, "listed", 0.7),
        (scores.predict_trashed_groups, "trashed", 0.75),
    ],
)
def test_scores_meet_min_auc_and_are_calibrated(
    spark, data_dirs, size, query, label, least_area
):
    scored_pdf = query(spark, data_dirs[size]).toPandas()
    labelled_pdf = scored_pdf.dropna(subset=label)
    assert scored_pdf.score.between(0, 1).all()
    assert area_under_roc(labelled_pdf, label) >= least_area
    assert labelled_pdf.score.mean() == pytest.approx(
        labelled_pdf[label].mean(), abs=0.05
    )


@pytest.mark.parametrize("setting", ["tangled", *mark_slow("empty")])
def test_scores_every_row_once_despite_missing_values(spark, data_dirs, setting):
    tables = read_registry(data_dirs[setting])
    listed_numbers = brute_force.column(tables["key_list"], "vendornumber")
    vendors = filter(brute_force.in_scope, tables["clientownedvendor"])
    expected = {
        scores.score_mistaken_vendors: [
            (row["id"], row["vendornumber"] in listed_numbers) for row in vendors
        ],
        scores.predict_trashed_groups: [
            (row["id"], row["trashed"]) for row in tables["clientownedvendorgroup"]
        ],
    }
    for query, labels in expected.items():
        assert_same_rows(
            query(spark, data_dirs[setting])
            .where("score BETWEEN 0 AND 1")
            .drop("score"),
            labels,
        )


def test_cross_fit_prevents_label_leakage_within_unit(spark):
    def score_first_unit(unit_label: bool):
        label_expr = f"if(id < 10, {unit_label}, id % 7 > 2 OR id % 5 = 0) AS label"
        df = spark.range(900).selectExpr(
            "id", "double(id % 7) AS x", "string(id DIV 10) AS unit", label_expr
        )
        scored_df = cross_fit(
            df, "label", FeatureColumns(["x"], ["unit"]), F.col("unit")
        ).rows
        return [row.score for row in scored_df.where("id < 10").orderBy("id").collect()]

    assert score_first_unit(True) == pytest.approx(score_first_unit(False))


def test_saved_model_scores_later_imports_and_reported_auc_is_accurate(
    spark, data_dirs, tmp_path
):
    request = default_request(spark, data_dirs["supplied"])
    held_out = score_mistaken_vendors(request, str(tmp_path / "model"))
    expected_auc = area_under_roc(held_out.rows.toPandas(), "listed")
    assert held_out.quality.area_under_roc == pytest.approx(expected_auc, abs=0.005)
    import_scores_df = score_later_import(
        request.source, request.vendors_in_scope(), str(tmp_path / "model")
    )
    assert (
        area_under_roc(
            import_scores_df.join(held_out.rows.drop("score"), "vendor_id").toPandas(),
            "listed",
        )
        > 0.7
    )


def test_falls_back_to_constant_score_with_too_few_labels(request_over, tmp_path):
    request = request_over(
        key_list=make_upload_rows("0"),
        clientownedvendor=[vendor(n, str(n)) for n in range(4)],
    )
    held_out = score_mistaken_vendors(request, str(tmp_path / "model"))
    import_scores_df = score_later_import(
        request.source, request.vendors_in_scope(), str(tmp_path / "model")
    )
    assert {
        row.score for df in (held_out.rows, import_scores_df) for row in df.collect()
    } == {0.25}
    assert held_out.quality.area_under_roc is None
