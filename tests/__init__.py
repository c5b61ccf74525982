"""Test suite for slicewise."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
