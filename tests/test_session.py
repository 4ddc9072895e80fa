"""Tests that temporary Spark config values are unset after use and never override the caller's."""

import pytest

from marginbook.session import unless_set

KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_config_is_unset_after_exception(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), unless_set(spark, KEY, "1024"):
        assert spark.conf.get(KEY) == "1024"
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_config_is_unset_when_last_overlapping_context_exits(spark):
    first_context, second_context = (unless_set(spark, KEY, "1024") for _ in range(2))
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(KEY) == "1024"
    assert spark.conf.get(KEY, None) is None


def test_caller_config_is_not_overridden(spark):
    spark.conf.set(KEY, "2048")
    try:
        with unless_set(spark, KEY, "1024"):
            assert spark.conf.get(KEY) == "2048"
        assert spark.conf.get(KEY) == "2048"
    finally:
        spark.conf.unset(KEY)
