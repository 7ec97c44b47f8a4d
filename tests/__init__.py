"""Library test suite. TEST_DATA_DIR points to the directory containing the test datasets."""

import pytest

pytest.register_assert_rewrite("tests.support")
