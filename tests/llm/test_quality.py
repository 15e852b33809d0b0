"""Test document- and host-level quality filtering. Hosts and their texts are synthetic."""

import numpy as np
import pytest

from carelake.llm.quality import fit_beta_prior
from carelake.llm.queries import quality_results
from tests.support import column, sample_data_dir


def test_fit_beta_prior_recovers_host_failure_rate_distribution():
    rng = np.random.default_rng(1)
    n_docs = rng.integers(1, 60, 20_000)
    n_failed = rng.binomial(n_docs, rng.beta(3, 12, len(n_docs)))
    sums = [
        terms.sum()
        for terms in (n_docs, n_docs * n_docs, n_failed, n_failed * n_failed / n_docs)
    ]
    assert fit_beta_prior(len(n_docs), *sums) == pytest.approx((0.2, 15), rel=0.05)


def test_quality_results_match_sample_labels(spark):
    data_dir = sample_data_dir("sf0.01")
    labeled_df = quality_results(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    assert labeled_df.filter("quality = 1 AND NOT base_failed AND NOT kept").isEmpty()
    assert labeled_df.filter("quality = 0 AND kept").isEmpty()
