"""Shared plan fragments of one job over one set of landed tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans import features as FT
from panelkit.plans import forecast as FC
from panelkit.plans import ingest as I
from panelkit.plans import lineups as LU
from panelkit.session import materialize
from panelkit.sources import payloads as P
from panelkit.sources.tables import Landing, load_landing


class Job:
    """Lazily built DataFrames of the whole pipeline; each is built once per job."""

    def __init__(self, spark: SparkSession, landing: Landing, codes: list[str] | None = None):
        self.spark = spark
        self.landing = landing
        if codes is not None:
            # Known counter codes skip the discovery job (a full parse of the history payloads).
            self.__dict__["codes"] = list(codes)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, codes: list[str] | None = None) -> "Job":
        return cls(spark, load_landing(spark, folder), codes)

    @cached_property
    def latest_histories(self) -> DataFrame:
        """Newest accepted history document per athlete-season, with the codes of all its fetches."""
        return materialize(P.latest_history_docs(self.landing.history_payloads, with_codes=True))

    @cached_property
    def codes(self) -> list[str]:
        """Counter codes of the rule sets and of any accepted payload."""
        return I.counter_code_list(self.landing, self.latest_histories)

    @cached_property
    def dimension(self) -> DataFrame:
        return materialize(I.entity_dimension(self.landing.market_pages))

    @cached_property
    def schedule(self) -> DataFrame:
        return I.team_schedule(self.landing.match_payloads)

    def to_date(self) -> "Job":
        """The same job without fixtures of rounds that are yet to come."""
        landing = self.landing
        return Job(self.spark, landing.replace(
            match_payloads=I.fixtures_to_date(landing.match_payloads, landing.league_seasons)))

    def in_play(self, codes: list[str] | None = None) -> "Job":
        """The same job for the league-seasons that have a current round.

        Models are fitted per league-season and lineups are picked for current rounds, so finished seasons
        change neither; their number grows with every year. Without ``codes``, counter
        codes that only finished seasons have get no column.
        """
        landing, seasons = self.landing, F.broadcast(FC.open_seasons(self.landing.league_seasons).select(*FC.GROUP))
        tables = ("market_pages", "match_payloads", "history_payloads")
        job = Job(self.spark, landing.replace(
            **{name: getattr(landing, name).join(seasons, FC.GROUP, "left_semi") for name in tables}), codes)
        if "latest_histories" in self.__dict__:
            job.__dict__["latest_histories"] = self.latest_histories.join(seasons, FC.GROUP, "left_semi")
        return job

    @cached_property
    def history(self) -> DataFrame:
        """The athlete panel, taken from the feature rows where they are there already."""
        if "features" in self.__dict__:
            return self.features.select(*I.HISTORY_BASE_COLUMNS, *[f"scout_{c}" for c in self.codes])
        return materialize(I.entity_history(self.landing, self.codes, self.dimension, self.latest_histories))

    @cached_property
    def features(self) -> DataFrame:
        """Feature rows, built in one pass with the panel unless that is stored already."""
        if "history" in self.__dict__:
            return materialize(FT.feature_table(self.landing, self.codes, self.history, self.dimension, self.schedule))
        return materialize(FT.features_from_documents(
            self.landing, self.codes, self.latest_histories, self.dimension, self.schedule))

    @cached_property
    def all_features(self) -> DataFrame:
        """Feature rows and the fixtures that no athlete row matched."""
        return FT.with_unmatched_fixtures(self.features, self.schedule)

    @cached_property
    def current_features(self) -> DataFrame:
        """Current-round feature rows of open seasons: a small part that every forecast reads."""
        rows = self.features.join(FC.open_seasons(self.landing.league_seasons), FC.GROUP)
        return materialize(rows.where(F.col("period") == F.col("current_period")).select(*self.features.columns))

    @cached_property
    def points(self) -> DataFrame:
        models, _ = FC.points_model(self.features, self.landing.league_seasons)
        return materialize(FC.forecast_points(self.current_features, self.landing.league_seasons, models=models))

    @cached_property
    def prices(self) -> DataFrame:
        model = FC.price_model(self.features, self.landing.league_seasons)
        return materialize(FC.forecast_prices(self.current_features, self.landing.league_seasons, self.points, model))

    @cached_property
    def current_rows(self) -> DataFrame:
        """Current-round feature rows of open seasons with both forecasts attached."""
        rows = self.current_features.join(FC.open_seasons(self.landing.league_seasons), FC.GROUP)
        return rows.join(self.points, FC.KEY, "left").join(self.prices, FC.KEY, "left")

    @cached_property
    def pool(self) -> DataFrame:
        return materialize(LU.candidate_pool(self.current_rows))

    @cached_property
    def quotas(self) -> DataFrame:
        return LU.formation_quotas(self.landing.lineup_scenarios, self.landing.league_seasons)

    @cached_property
    def lineups(self) -> DataFrame:
        return materialize(LU.pick_lineups(self.quotas, self.pool))
