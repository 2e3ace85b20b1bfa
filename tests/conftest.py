"""Shared pytest fixtures."""

import contextlib

import pytest

from apronworks.session import build_session
from tests import messy
from tests.support import data_folder, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session whose Python workers cannot import the package, as on a cluster."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.shuffle.partitions": "8",
    }
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_source():
    """Return the sample data folder, at a scale factor with enough components to test models."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def messy_tables():
    """Generate small raw tables, as lists of records, covering every data quality issue the library handles."""
    return messy.generate_tables()


@pytest.fixture(scope="session")
def messy_source(messy_tables, tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("messy"), **messy_tables)


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))
