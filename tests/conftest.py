import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    from quire.session import local_session

    s = local_session(cores="*", shuffle_partitions=8, app="quire-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR; no default)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(data_dir) -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    odd = data_dir / "odd"
    if not odd.exists():
        pytest.skip("no odd tables")
    return str(odd)


# A ten-document sample corpus of one line each (files 2 and 6 end in a space).
SAMPLE = [
    ("1.txt", "antony brutus caeser cleopatra mercy worser"),
    ("2.txt", "antony brutus caeser calpurnia "),
    ("3.txt", "mercy worser"),
    ("4.txt", "brutus caeser mercy worser"),
    ("5.txt", "caeser mercy worser"),
    ("6.txt", "antony caeser mercy "),
    ("7.txt", "angels fools fear in rush to tread where"),
    ("8.txt", "angels fools fear in rush to tread where"),
    ("9.txt", "angels fools in rush to tread where"),
    ("10.txt", "fools fear in rush to tread where"),
]

# A corpus for what the sample cannot show: repeated words, punctuation, case,
# line breaks, empty and blank files, a term found in every document.
EDGE = [
    ("1.txt", "To be or not to be"),
    ("2.txt", "to be,\nor NOT to be"),
    ("3.txt", "be be be"),
    ("4.txt", ""),
    ("5.txt", " \n"),
    ("10.txt", "be"),
]


@pytest.fixture(scope="session")
def sample_docs(spark):
    return spark.createDataFrame(SAMPLE, "doc_name string, text string")


@pytest.fixture(scope="session")
def edge_docs(spark):
    return spark.createDataFrame(EDGE, "doc_name string, text string")
