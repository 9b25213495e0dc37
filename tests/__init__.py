"""Test suite for the library. Set ``TEST_DATA_DIR`` to the directory of sample tables."""

import pytest

pytest.register_assert_rewrite("tests.support")
