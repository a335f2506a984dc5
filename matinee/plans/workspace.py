"""Artifacts shared between jobs that use the same output location.

Each artifact records its lineage (``origin``): the history and catalog for the model, the model for the latent
factors, and the split for tuning results. Input tables are identified by a fingerprint of their files. An artifact
whose lineage does not match is never treated as current.
"""

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from matinee.operators import splits
from matinee.operators.factorization import (
    DEFAULT_FACTORIZATION,
    Taste,
    FactorizationSettings,
    factorize,
    prepare_residuals,
)
from matinee.operators.facts import select_movie_features, filter_usable_ratings
from matinee.operators.fitting import fit, shared_grid_scope
from matinee.operators.model import DEFAULT_PENALTIES, Penalties, RatingModel
from matinee.operators.sampling import SplitSpec
from matinee.operators.splits import (
    TEST_SPLIT_SPEC,
    VALIDATION_SPLIT_SPEC,
    Holdout,
    Splits,
)
from matinee.sources.dataset import SCHEMAS, Dataset
from matinee.sources.ledger import LogStructuredTable
from matinee.sources.scratch import scratch_scope
from matinee.sources.store import Bundle, Store

MODEL = "model"
FACTORS = "taste"
PENALTIES = "penalties"
FACTORIZATION_TRIALS = "taste_trials"
HISTORY = "history"
CATALOG = "catalog"
HOLDOUT = "holdout"
TRAIN_TEST = "train_test"
STANDARD_SPLITS = "standard_splits"


class Workspace:
    """A job's input tables (``data``) and output store (``store``)."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        sheets_path: str | None = None,
    ):
        self.spark = spark
        self.data = Dataset(spark, data_dir, sheets_path)
        self.store = Store(spark, output_dir)
        self._is_kept = bool(output_dir)
        self._history = LogStructuredTable(self.store, HISTORY, SCHEMAS["ratings"])

    def history(self) -> LogStructuredTable:
        """Return the history table that releases and feeds are appended to, initializing it from ``ratings``."""
        self._history.post(0, lambda: self.data.table("ratings"))
        return self._history

    def append_to_history(self, df: DataFrame) -> None:
        """Append ``df``, which should be cheap to recompute. Empty input is skipped, so fitted models stay current."""
        if not df.isEmpty():
            self.history().post(self._history.next_number(), lambda: df)

    def current_ratings(self) -> DataFrame:
        """Return the usable ratings, including any that earlier jobs have appended to the history."""
        return (
            filter_usable_ratings(self._history.read())
            if self._history.next_number()
            else self.data.ratings()
        )

    def catalog(self) -> DataFrame:
        """Return the catalog that releases are merged into, initializing it from ``movies``."""
        return self.store.load_or_build(CATALOG, lambda: self.data.table("movies"))

    def current_traits(self) -> DataFrame:
        """Return the movie features, including changes that earlier jobs have merged into the catalog."""
        return (
            select_movie_features(self.catalog())
            if self.store.has(CATALOG)
            else self.data.traits()
        )

    def before_delivery(
        self, name: str, batch: DataFrame, take_snapshot: Callable[[], dict]
    ) -> dict:
        """Return the snapshot taken when ``batch`` was first seen, so that reruns compare against the same baseline."""
        fingerprint = batch.agg(count("*"), bit_xor(xxhash64(*batch.columns))).first()
        return self.store.load_or_build_bundle(
            name, lambda: Bundle({}, take_snapshot()), {"delivery": list(fingerprint)}
        ).values

    def _data_origin(
        self, n_history_entries: int = 0, catalog_version: str | None = None
    ) -> dict:
        """Build lineage from the history entry count and catalog version, falling back to input file fingerprints."""
        input_tables = [
            name
            for name, version in (
                ("ratings", n_history_entries),
                ("movies", catalog_version),
            )
            if not version
        ]
        return {
            HISTORY: n_history_entries,
            CATALOG: catalog_version,
            "files": self.data.fingerprint(*input_tables),
        }

    def _model_origin(self) -> dict:
        return self._data_origin(
            self._history.next_number(), self.store.edition(CATALOG)
        )

    def fit_model(self, penalties: Penalties = DEFAULT_PENALTIES) -> RatingModel:
        """Fit the model on the current ratings, store it, and return it as loaded from storage."""
        lineage = self._model_origin()
        ratings = self.current_ratings()
        movie_features = self.current_traits()
        bundle = self.store.build_bundle(
            MODEL, lambda: fit(ratings, movie_features, penalties).to_bundle(), lineage
        )
        return RatingModel.from_bundle(bundle)

    def model(self, version: str | None = None) -> RatingModel:
        """Load the latest or given version of the model. If no model is stored, fit one with the default penalties."""
        if not self.store.has(MODEL):
            return self.fit_model()
        return RatingModel.from_bundle(self.store.load_bundle(MODEL, version))

    def current_model(self) -> RatingModel:
        """Return an up-to-date model, refitting the stored one with the same penalties if its inputs have changed."""
        if not self.store.has(MODEL):
            return self.fit_model()
        model = self.model()
        return (
            model
            if self.store.has(MODEL, self._model_origin())
            else self.fit_model(Penalties(**model.penalties))
        )

    def candidate(self, name: str, penalties: Penalties) -> RatingModel:
        """Load or fit a model on the input tables with these penalties, storing it as ``name`` without serving it."""

        def build_bundle() -> Bundle:
            return fit(self.data.ratings(), self.data.traits(), penalties).to_bundle()

        lineage = {"data": self._data_origin(), PENALTIES: list(penalties)}
        return RatingModel.from_bundle(
            self.store.load_or_build_bundle(name, build_bundle, lineage)
        )

    def serve(self, name: str) -> None:
        """Promote a stored :meth:`candidate` to be the served model, unless it already is.

        Readers see the previous model until the new one is fully written.
        """
        candidate = self.store.load_bundle(name)
        lineage = self.store.origin_of(next(self.store.versions(name)))["data"]
        if (
            not self.store.has(MODEL, lineage)
            or self.model().penalties != candidate.values["penalties"]
        ):
            self.store.save_bundle(MODEL, candidate, lineage)

    def pinned_model(self, name: str) -> RatingModel:
        """Return a snapshot of the model taken when ``name`` was first requested. Later refits do not affect it."""
        return RatingModel.from_bundle(
            self.store.load_or_build_bundle(name, lambda: self.model().to_bundle())
        )

    def learn_taste(
        self, settings: FactorizationSettings = DEFAULT_FACTORIZATION
    ) -> Taste:
        """Fit latent factors on the current model's residuals, and store them."""
        with shared_grid_scope(self.current_ratings()):
            model = self.current_model()
            ratings = self.current_ratings()

            def fit_factors() -> Bundle:
                return factorize(
                    prepare_residuals(model, ratings), settings
                ).to_bundle()

            return Taste.from_bundle(
                self.store.build_bundle(
                    FACTORS, fit_factors, self.store.editions(MODEL)
                )
            )

    def taste(self) -> Taste:
        """Return the latent factors for the stored model. Stale factors are refitted with their original settings."""
        if not self.store.has(FACTORS):
            return self.learn_taste()
        factors = Taste.from_bundle(self.store.load_bundle(FACTORS))
        return (
            factors
            if self.store.has(FACTORS, self.store.editions(MODEL))
            else self.learn_taste(factors.settings)
        )

    def current_taste(self) -> Taste:
        """Return the latent factors for every user and movie in the current ratings."""
        with shared_grid_scope(self.current_ratings()):
            self.current_model()
            return self.taste()

    def _ratings_to_split(self) -> DataFrame:
        return self.data.ratings().drop("rated_at")

    def store_holdout(self, split_spec: SplitSpec = VALIDATION_SPLIT_SPEC) -> Holdout:
        """Split the ratings into development and validation sets, and store both for downstream jobs."""

        def build_bundle() -> Bundle:
            holdout = splits.split_holdout(self._ratings_to_split(), split_spec)
            return Bundle(
                {"dev": holdout.dev, "validation": holdout.validation},
                asdict(split_spec),
            )

        return Holdout(**self.store.build_bundle(HOLDOUT, build_bundle).tables)

    def holdout(self) -> Holdout:
        """Load the stored holdout split, or compute the default one for this job only."""
        if self.store.has(HOLDOUT):
            return Holdout(**self.store.load_bundle(HOLDOUT).tables)
        return splits.split_holdout(self._ratings_to_split())

    def store_train_test(self, split_spec: SplitSpec = TEST_SPLIT_SPEC) -> Splits:
        """Split the holdout's ``dev`` rows into train, test and discarded sets, and store them.

        If the output location is persistent and has no holdout split yet, that is stored too.
        """
        if self._is_kept and not self.store.has(HOLDOUT):
            self.store_holdout()
        if self.store.has(HOLDOUT):
            subsets = splits.split_dev(self.holdout(), split_spec)
        else:
            subsets = splits.split(self._ratings_to_split(), test_draw=split_spec)
        tables = {
            "train": subsets.train,
            "test": subsets.test,
            "discarded": subsets.discarded,
        }
        self.store.save_bundle(
            TRAIN_TEST, Bundle(tables, asdict(split_spec)), self.store.editions(HOLDOUT)
        )
        return Splits(
            subsets.dev, subsets.validation, **self.store.load_bundle(TRAIN_TEST).tables
        )

    def _standard_splits(self) -> Bundle:
        return Bundle(vars(splits.split(self._ratings_to_split())), {})

    def keep_splits(self) -> None:
        """Store :meth:`splits` for downstream jobs to reuse. Default splits are invalidated when the input changes."""
        if self.store.has(HOLDOUT):
            self.splits()
        else:
            self.store.load_or_build_bundle(
                STANDARD_SPLITS, self._standard_splits, self.split_origin()
            )

    def splits(self) -> Splits:
        """Return the stored holdout with its train/test split, falling back to the default splits of the input."""
        if not self.store.has(HOLDOUT):
            has_current_splits = self._is_of_current_split(STANDARD_SPLITS)
            return Splits(
                **(
                    self.store.load_bundle(STANDARD_SPLITS)
                    if has_current_splits
                    else self._standard_splits()
                ).tables
            )
        if not self.store.has(TRAIN_TEST, self.store.editions(HOLDOUT)):
            with scratch_scope(self.spark):
                self.store_train_test()
        return Splits(
            **self.store.load_bundle(HOLDOUT).tables,
            **self.store.load_bundle(TRAIN_TEST).tables,
        )

    def split_origin(self) -> dict:
        """Return the lineage for a result computed on :meth:`splits`."""
        return (
            self.store.editions(HOLDOUT, TRAIN_TEST)
            if self.store.has(HOLDOUT)
            else self._data_origin()
        )

    def _is_of_current_split(self, name: str) -> bool:
        return self.store.has(name) and self.store.has(name, self.split_origin())

    def _tuned(self, name: str) -> DataFrame:
        if self.store.has(name) and not self._is_of_current_split(name):
            raise ValueError(
                f"The stored {name} come from an earlier split. Tune again."
            )
        return self.store.load(name)

    def chosen_penalties(self) -> dict[str, float | None]:
        """Return the penalties selected by the last tuning run, with ``None`` where there were no test rows."""
        return dict(self._tuned(PENALTIES).select("term", "penalty").collect())

    def current_penalties(self) -> dict[str, float | None]:
        """Return :meth:`chosen_penalties` if they were tuned on the current split, otherwise an empty dict."""
        if not self._is_of_current_split(PENALTIES):
            return {}
        return dict(self.store.load(PENALTIES).select("term", "penalty").collect())

    def tuned_taste(self, settings: FactorizationSettings) -> FactorizationSettings:
        """Return ``settings`` with the number of factors and the penalty selected by the last tuning run."""
        best_trial = self._tuned(FACTORIZATION_TRIALS).filter("is_best").first()
        return settings._replace(length=best_trial.length, penalty=best_trial.penalty)
