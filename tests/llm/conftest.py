"""Input data fixtures for the corpus job tests."""

import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    write_data_folder,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    return write_data_folder(
        with_conflicting_columns(documents(spark, edge_case_rows())),
        tmp_path_factory.mktemp("corpus"),
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_data_folder(
        with_conflicting_columns(documents(spark, [])),
        tmp_path_factory.mktemp("corpus"),
    )


@pytest.fixture(scope="session")
def supplied_corpus(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(params=["supplied", "odd", "empty"])
def any_corpus(request) -> str:
    return request.getfixturevalue(f"{request.param}_corpus")
