"""Tests for the boxledger library."""

import pytest

pytest.register_assert_rewrite("tests.support")
