"""Tests that Mondrian equivalence classes are k-anonymous, disjoint, unsplittable and not over-generalized."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lakecull.operators.anonymity import anonymize
from lakecull.plans.registry import VENDOR
from lakecull.queries import privacy
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.registries import read_registry


def check_equivalence_classes(rows, quasi_ids: dict, k: int) -> list[float]:
    """Assert the class invariants and return the mean fraction of each quasi-identifier's domain in a row's range."""
    assert sorted(row[0] for row in rows) == sorted(quasi_ids)
    domains = [
        sorted(set(values), key=lambda x: (x is not None, x))
        for values in zip(*quasi_ids.values())
    ]
    rank_maps = [
        {value: rank for rank, value in enumerate(domain)} for domain in domains
    ]
    rows_by_class = defaultdict(list)
    frequencies = Counter(quasi_ids.values())
    bounding_boxes = []
    for row in rows:
        rows_by_class[row.class_id].append(row)
        assert row[1:3] == (
            frequencies[quasi_ids[row[0]]],
            frequencies[quasi_ids[row[0]]] < k,
        )
    for class_id, members in rows_by_class.items():
        ranks = np.sort(
            [
                [
                    rank_map[value]
                    for rank_map, value in zip(rank_maps, quasi_ids[row[0]])
                ]
                for row in members
            ],
            axis=0,
        )
        bounds = tuple(
            domain[ranks[end, dim]]
            for dim, domain in enumerate(domains)
            for end in (0, -1)
        )
        assert {row[4:] for row in members} == {
            (len(members), *bounds)
        } and class_id == min(row[0] for row in members)
        assert len(members) >= min(k, len(rows))
        assert len(members) < 2 * k or (ranks[k - 1] == ranks[-k]).all()
        bounding_boxes.append(ranks[[0, -1]])
    if not bounding_boxes:
        return []
    lows, highs = np.transpose(bounding_boxes, (1, 0, 2))
    assert ((lows[:, None] <= highs) & (lows <= highs[:, None])).all(
        axis=2
    ).sum() == len(bounding_boxes)
    widths = np.average(
        highs - lows + 1, axis=0, weights=list(map(len, rows_by_class.values()))
    )
    return list(widths / list(map(len, domains)))


@pytest.mark.parametrize("query", [privacy.anonymize_retained_vendors])
@pytest.mark.parametrize("setting", ["supplied", "large", "shuffled", "empty"])
def test_anonymizes_retained_vendors(query, setting, settings, run_ahead):
    result = run_ahead(query, setting)
    data_dir = settings[setting][1]
    assert_matches_sql(
        result.select("vendor_id", "look_alikes", "at_risk"),
        privacy.EQUIVALENCE_CLASS_SIZES_SQL,
        data_dir,
    )
    rows = result.collect()
    vendors = {vendor["id"]: vendor for vendor in read_registry(data_dir)[VENDOR]}
    quasi_ids = {
        vendor["id"]: (
            vendor["client_id"],
            vendor["createtime"] and vendor["createtime"].date(),
            vendor["annual_spend"],
        )
        for vendor in (vendors[row.vendor_id] for row in rows)
    }
    normalized_widths = check_equivalence_classes(rows, quasi_ids, 5)
    assert len(rows) < 1000 or max(normalized_widths) <= 0.3


def test_regions_exceeding_task_limit_are_split_by_spark_first(spark):
    rng = random.Random(1)
    random_points = (
        (rng.choice([None, *"abcdef"]), rng.choice([None, 0.0, rng.random()]))
        for _ in range(4000)
    )
    quasi_ids = dict(enumerate([*random_points, *[("a", 0.5)] * 2000]))
    df = spark.createDataFrame(
        [(n, *values) for n, values in quasi_ids.items()],
        "region long, rank_0 string, x double",
    )
    anonymized = anonymize(
        df, "region", {"letter": "rank_0", "number": "x"}, k=3, points_per_task=60
    )
    rows = anonymized.rows.collect()
    check_equivalence_classes(rows, quasi_ids, 3)
    assert anonymized.release().columns == [
        "class_size",
        "letter_low",
        "letter_high",
        "number_low",
        "number_high",
    ]
    assert_same_rows(anonymized.release(), {row[4:] for row in rows})


def test_fewer_than_k_rows_form_one_suppressed_class(spark):
    anonymized = anonymize(
        spark.sql("VALUES (7, NULL), (8, 2), (8, 2) AS t(id, age)"),
        "id",
        {"age": "age"},
        k=4,
    )
    assert_same_rows(
        anonymized.rows,
        [(7, 1, True, 7, 3, None, 2), *[(8, 2, True, 7, 3, None, 2)] * 2],
    )
    assert anonymized.release().isEmpty()
