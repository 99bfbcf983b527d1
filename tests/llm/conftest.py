import pytest

from tests.conftest import BUILT
from tests.support import data_folder


@pytest.fixture(scope="session")
def corpus(request):
    """Return the directory of the first stored corpus in ``--tables``, defaulting to the smallest corpus."""
    dataset_names = request.config.getoption("tables", None) or []
    return data_folder(
        next((name for name in dataset_names if name != BUILT), "sf0.001")
    )
