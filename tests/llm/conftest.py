import os

import pytest


@pytest.fixture(scope="session")
def large_sample(sample):
    """Return the path to a sample of 10,000 realistic documents, enough to evaluate a model."""
    return os.path.join(os.path.dirname(sample), "sf0.1")
