"""Shared test helpers and data."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
