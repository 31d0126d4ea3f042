"""Fixtures for the sample corpus and a small synthetic edge-case corpus."""

import pytest

from tests.llm.corpora import Corpus, write_edge_case_corpus


@pytest.fixture(scope="session")
def corpus(spark, sample):
    return Corpus(spark, sample.folder)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    return Corpus(spark, write_edge_case_corpus(tmp_path_factory.mktemp("odd_corpus")))


@pytest.fixture(params=["corpus", "odd_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)
