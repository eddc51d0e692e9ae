"""Shared inputs of the jobs: decoded, cleaned and table frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamepulse.operators import decode as D
from gamepulse.operators import rules as R
from gamepulse.session import prepare_session
from gamepulse.sources import tables as T


def raw(spark: SparkSession, base: str) -> DataFrame:
    prepare_session(spark)
    return T.raw_events(spark, base)


def decoded(spark: SparkSession, base: str) -> DataFrame:
    return D.decode_wide(raw(spark, base))


def rules(spark: SparkSession, base: str) -> list[R.Rule]:
    prepare_session(spark)
    return R.load_rules(T.clean_rules(spark, base))


def cleaned(spark: SparkSession, base: str) -> DataFrame:
    """The canonical cleaned event frame: decoded messages with the rule chain applied."""
    return R.apply_rules(decoded(spark, base), rules(spark, base))


def saved_state(spark: SparkSession, base: str) -> DataFrame:
    prepare_session(spark)
    return T.user_country_state(spark, base)


def landed(spark: SparkSession, base: str) -> DataFrame:
    prepare_session(spark)
    return T.landed_events(spark, base)
