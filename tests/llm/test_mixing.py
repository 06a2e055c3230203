"""Test that the cube method's flight phase preserves totals and expectations, and sources meet hand-computed targets."""

import random
from collections import Counter

import numpy as np
import pytest

from shirepulse.frames import create_literal_df
from shirepulse.llm import queries
from shirepulse.llm.mixing import (
    MixtureConfig,
    run_flight_phase,
    run_landing_phase,
    mix_corpus,
    plan_mix,
    compute_source_targets,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents
from tests.rows import LARGE_DATA_CONF, settings


@pytest.mark.parametrize(
    "sizes", [[900, 40, 30, 30, 7, 2, 0, 0], [5] * 8, [90] + [5] * 7]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    rng, sizes = np.random.default_rng(1), np.array(sizes)
    inclusion_probs = np.array([0.3, 0.9, 0.5, 1, 0.1, 0, 0.6, 0.4])
    samples = np.array(
        [run_flight_phase(inclusion_probs, sizes, rng) for _ in range(3000)]
    )
    assert np.allclose(samples @ sizes, inclusion_probs @ sizes) and np.allclose(
        samples.sum(axis=1), inclusion_probs.sum()
    )
    assert (~np.isin(samples, (0, 1))).sum(axis=1).max() <= 2
    assert np.abs(samples.mean(axis=0) - inclusion_probs).max() < 0.035


def test_landing_phase_minimizes_word_count_error():
    assert run_landing_phase(
        np.array([1, 0.45, 0.3, 0]), np.array([5, 100, 40, 9])
    ).tolist() == [1, 0, 1, 0]


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # The budget is 450 words. The first source is capped at 20; the second's share of the rest (287) is capped at 180.
    sources = create_literal_df(
        spark, [(10, 3), (90, 2), (200, 1), (0, 3)], "source_size bigint, weight int"
    )
    assert_same_rows(
        compute_source_targets(sources, 1.5, 2).select("target"),
        zip([20.0, 180.0, 250.0, 0.0]),
    )
    assert_same_rows(
        compute_source_targets(sources, 9, 2).select("target"),
        zip([20.0, 180.0, 400.0, 0.0]),
    )


def test_large_source_is_balanced_across_blocks_regardless_of_partitioning(spark):
    rng = random.Random(2)
    rows = [(n, "w " * rng.randint(1, 100), None, "even") for n in range(1000)]
    rows += [
        (n, "w " * int(rng.paretovariate(1.5) * 20), None, "long-tailed")
        for n in range(1000, 1500)
    ]
    config = MixtureConfig(weights=(1, 1), budget=0.9, max_epochs=2, block_rows=20)
    plan = plan_mix(documents(spark, rows), config)
    for (source_size, target), group in plan.toPandas().groupby(
        ["source_size", "target"]
    ):
        assert (
            abs((group["copies"] * group["size"]).sum() - target)
            <= group["size"].max() / 2
        )
        assert group["copies"].sum() == pytest.approx(
            len(group) * target / source_size, abs=5
        )
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            plan_mix(documents(spark, rows[::-1]).repartition(5), config), plan
        )


def test_query_meets_targets_on_sample_data(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).toPandas()
    sources = plan.groupby(["source_size", "target"], as_index=False)[
        ["taken", "size"]
    ].sum()
    assert (sources["size"] == sources["source_size"]).all() and (
        plan["taken"] <= 2 * plan["size"]
    ).all()
    assert sources["target"].sum() == pytest.approx(1.5 * plan["size"].sum())
    assert np.allclose(sources["taken"], sources["target"], rtol=0.05)


def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, "a\x0bb\xa0c ", None, "Z")] * 2,
        (2, None, None, "a"),
        (None, "w " * 200_000, None, "é"),
        (3, "", None, "é"),
        (1, "one", None, None),
    ]
    docs = documents(spark, rows)
    config = MixtureConfig(weights=(3, 1, 2), budget=2, max_epochs=2)
    assert_same_rows(
        plan_mix(docs, config).drop("row_key"),
        [
            *[(1, 2, 4, 8.0, 2)] * 2,
            (2, 0, 0, 0.0, 0),
            (None, 200_000, 200_000, 400_000.0, 2),
            (3, 0, 200_000, 400_000.0, 2),
            (1, 1, 1, 2.0, 2),
        ],
    )
    mixed_docs = mix_corpus(docs, config)
    assert mixed_docs.dtypes == docs.dtypes
    assert Counter(row.source for row in mixed_docs.collect()) == {
        "Z": 4,
        "é": 4,
        None: 2,
    }


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    rows = [
        (n, "w " * 10, None, source)
        for n, source in enumerate(["", "Z", "a", "\uffff", "😀", None])
    ]
    plan = plan_mix(
        documents(spark, rows),
        MixtureConfig(weights=(3, 1, 2, 4), budget=0.7, max_epochs=2),
    )
    assert_same_rows(
        plan.select("doc_id", "target"), enumerate([9.0, 3.0, 6.0, 12.0, 9.0, 3.0])
    )
