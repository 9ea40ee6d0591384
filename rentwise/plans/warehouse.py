"""The warehouse as a set of lazily built DataFrames over one folder of raw tables.

Every layer is a property computed once per ``Warehouse`` from the layers below it, so a job
that needs the session fact and the booking fact shares one plan for the staged inputs.
Nothing is materialised here; jobs decide what to write.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rentwise.plans import intermediate, marts, staging
from rentwise.session import AS_OF_KEY
from rentwise.sources.io import checkpointed, read_raw
from rentwise.sources.schemas import RAW_TABLES
from rentwise.plans.marts import AS_OF


class Warehouse:
    def __init__(self, spark: SparkSession, source_dir: str, as_of: str | None = None,
                 overrides: dict[str, DataFrame] | None = None, materialize: bool = False):
        """``as_of`` is the time of the run: by default the session's ``spark.rentwise.as.of``, or the
        end of the supplied data. ``overrides`` replaces raw tables (by raw name) or built layers (by property name),
        for example stored intermediates, or the raw versions known on a replayed day.

        With ``materialize``, every layer is checkpointed once when first used, for jobs that
        read many layers many times (checks, the daily batch)."""
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of or spark.conf.get(AS_OF_KEY, None) or AS_OF
        self.materialize = materialize
        self._raw_overrides = {k: v for k, v in (overrides or {}).items() if k in RAW_TABLES}
        self._given = {k: v for k, v in (overrides or {}).items() if k not in RAW_TABLES}
        self.__dict__.update(self._given)

    def raw(self, name: str) -> DataFrame:
        if name in self._raw_overrides:
            return self._raw_overrides[name]
        return read_raw(self.spark, self.source_dir, name)

    def _keep(self, df: DataFrame) -> DataFrame:
        return checkpointed(self.spark, df) if self.materialize else df

    # staging
    @cached_property
    def stage_partners(self) -> DataFrame:
        return self._keep(staging.stage_partners(self.raw("raw_partners")))

    @cached_property
    def stage_sessions(self) -> DataFrame:
        return self._keep(staging.stage_sessions(self.raw("raw_sessions")))

    @cached_property
    def stage_searches(self) -> DataFrame:
        return self._keep(staging.stage_searches(self.raw("raw_searches")))

    @cached_property
    def stage_bookings(self) -> DataFrame:
        return self._keep(staging.stage_bookings(self.raw("raw_bookings")))

    @cached_property
    def stage_cancellations(self) -> DataFrame:
        return self._keep(staging.stage_cancellations(self.raw("raw_cancellations")))

    @cached_property
    def exchange_rates(self) -> DataFrame:
        return self._keep(staging.load_exchange_rates(self.raw("exchange_rates")))

    # intermediate
    @cached_property
    def partners(self) -> DataFrame:
        return self._keep(intermediate.build_partners(self.stage_partners))

    @cached_property
    def valid_sessions(self) -> DataFrame:
        return self._keep(intermediate.build_valid_sessions(self.stage_sessions))

    @property
    def valid_session_ids(self) -> DataFrame:
        """The ids of the valid sessions, which may repeat. Every human session has a valid version, so unless the sessions
        are stored, their ids are read without ranking the versions, which would shuffle whole rows."""
        if self.materialize or self._given.keys() & {"stage_sessions", "valid_sessions"}:
            return self.valid_sessions.select("session_id")
        return staging.human_sessions(self.raw("raw_sessions")).select("session_id")

    @cached_property
    def valid_searches(self) -> DataFrame:
        return self._keep(intermediate.build_valid_searches(self.stage_searches, self.valid_session_ids, self.partners))

    @cached_property
    def valid_bookings_with_rate_day(self) -> DataFrame:
        return self._keep(intermediate.build_valid_bookings(self.stage_bookings, self.partners, self.exchange_rates, keep_rate_day=True))

    @cached_property
    def valid_bookings(self) -> DataFrame:
        return self._keep(self.valid_bookings_with_rate_day.drop("rate_date_day"))

    @cached_property
    def cancellations(self) -> DataFrame:
        return self._keep(intermediate.build_cancellations(self.stage_cancellations, self.stage_bookings))

    # marts
    @cached_property
    def users_dim(self) -> DataFrame:
        return self._keep(marts.build_users_dim(self.valid_sessions))

    @cached_property
    def bookings_fact(self) -> DataFrame:
        return self._keep(marts.build_bookings_fact(self.valid_bookings, self.partners, self.valid_sessions, self.cancellations))

    @cached_property
    def sessions_fact(self) -> DataFrame:
        return self._keep(marts.build_sessions_fact(self.valid_sessions, self.valid_searches, self.valid_bookings, self.as_of))

    @cached_property
    def user_sessions(self) -> DataFrame:
        """The sessions of identified users as customer health reads them. Unless layers are stored or given, they come
        straight from the raw tables, so that only the few columns behind them are shuffled."""
        if self.materialize or self._given:
            return self.sessions_fact.where("user_id IS NOT NULL").select("session_id", "user_id", "dt_session", "nr_searches")
        searches = intermediate.count_valid_searches(self.raw("raw_searches"), self.partners)
        return marts.build_user_sessions(staging.stage_session_users(self.raw("raw_sessions")), searches)

    @cached_property
    def funnel_mart(self) -> DataFrame:
        return self._keep(marts.build_funnel_mart(self.sessions_fact))
