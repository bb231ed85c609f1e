"""Distributed training of gradient-boosted trees for binary and multiclass classification.

In each pass, executors build gradient histograms over their local blocks, merge them and select the best splits. This
grows the trees by one level and completes the subtrees of small nodes. Each tree is fitted to the gradients after all
previous rounds. Models trained together, such as cross-validation folds, share blocks and passes.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from larder.functions.values import column
from larder.models.ensemble import TreeEnsemble
from larder.models.scoring import align_features
from larder.models.store import write_nodes
from larder.operators.sampling import RANDOM_KEY, stored_draws
from larder.sources.filesystem import Location
from larder.training.blocks import BlockTable
from larder.training.data import Binning, TrainingData
from larder.training.growth import NODE_DTYPE, EnsembleBuilder
from larder.training.params import BoostingParams

# Approximate limit on histogram cells per pass. Shuffled raw rows get an equivalent budget, so memory use is bounded
# regardless of tree depth.
CELLS_PER_PASS = 2**23

_PROGRESS_MANIFEST = "_progress.json"


@dataclass(frozen=True)
class FitSpec:
    """The hyperparameters, row subset and features (all by default) for one model."""

    params: BoostingParams
    subset: int = 0
    features: Sequence[str] | None = None


def fit_model(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    params: BoostingParams = BoostingParams(),
    classes: Sequence[int] | None = None,
) -> TreeEnsemble:
    """Fit one model on all labelled rows. Each split learns a default direction for missing values (null or NaN)."""
    if params.subsample < 1 and RANDOM_KEY not in df.columns:
        df = stored_draws(
            align_features(df.filter(column(label).isNotNull()), features, [label]),
            params.seed,
        )
    return dict(
        fit_together(TrainingData(df, features, label, classes), [FitSpec(params)])
    )[0]


def fit_together(
    data: TrainingData, fits: Sequence[FitSpec]
) -> Iterator[tuple[int, TreeEnsemble]]:
    """Fit several models in shared passes, yielding (index in `fits`, model) as each one finishes."""
    if not fits:
        return
    builders = {fit_id: _start(data, fit) for fit_id, fit in enumerate(fits)}
    with data.blocks([_get_binning(data, fit) for fit in fits]) as table:
        for fit_id in _grow_ensembles(
            table, builders, [data.n_rows[fit.subset] for fit in fits]
        ):
            if builders[fit_id].finished_rounds == fits[fit_id].params.n_estimators:
                yield fit_id, builders.pop(fit_id).model()


def fit_resumable(
    data: TrainingData,
    params: BoostingParams,
    checkpoint_dir: str,
    save_every: int = 10,
    stop_after: int | None = None,
) -> TreeEnsemble:
    """Fit one model, checkpointing every `save_every` rounds and resuming from the latest checkpoint, if any.

    The result is identical to an uninterrupted fit. If `stop_after` is set, training pauses at that total round count.
    """
    ensemble = _start(data, FitSpec(params))
    checkpoints = _CheckpointStore(data.spark, checkpoint_dir, ensemble, data.n_rows[0])
    checkpoints.restore()
    last_round = min(params.n_estimators, stop_after or params.n_estimators)
    with data.blocks([_get_binning(data, FitSpec(params))]) as table:
        rounds = _grow_ensembles(table, {0: ensemble}, data.n_rows)
        while ensemble.finished_rounds < last_round:
            next(rounds)
            if (
                ensemble.finished_rounds % save_every == 0
                or ensemble.finished_rounds == last_round
            ):
                checkpoints.save()
    return ensemble.model()


def _get_binning(data: TrainingData, fit: FitSpec) -> Binning:
    return data.binning(fit.subset, fit.features, fit.params.max_bins)


def _start(data: TrainingData, fit: FitSpec) -> EnsembleBuilder:
    if fit.params.subsample < 1 and not data.has_draws:
        raise ValueError(
            "sampling rows needs a table with draws; see sampling.stored_draws"
        )
    binning = _get_binning(data, fit)
    return EnsembleBuilder(
        fit.params, binning.features, data.classes, binning.edges, binning.n_bins
    )


def _grow_ensembles(
    table: BlockTable, ensembles: Mapping[int, EnsembleBuilder], n_rows: Sequence[int]
) -> Iterator[int]:
    """Run passes until all ensembles are complete, yielding an ensemble's fit ID whenever it finishes a round.

    Rounds start in sync so that all fits reuse shuffle output in the same passes, and the wide levels of deep trees
    can use the cell budget freed by shallower fits.
    """
    rounds, scans, n_evaluations = {}, {}, 0
    while active := {
        fit_id: ens
        for fit_id, ens in ensembles.items()
        if ens.finished_rounds < ens.params.n_estimators
    }:
        n_evaluations += sum(
            active[fit_id].n_unsettled * n_rows[fit_id] for fit_id in rounds or active
        )
        if n_evaluations > table.rewrite_cost(sum(n_rows[fit_id] for fit_id in active)):
            table.rewrite(
                {fit_id: ens.settle().scores for fit_id, ens in active.items()}
            )
            n_evaluations = 0
        if not rounds:
            rounds.update(
                {
                    key: ens.grow_round(lambda: CELLS_PER_PASS // len(rounds))
                    for key, ens in active.items()
                }
            )
            scans = {fit_id: next(round_gen) for fit_id, round_gen in rounds.items()}
        for fit_id, splits in table.summarise(
            {key: active[key].scan(*scans[key]) for key in rounds}
        ).items():
            try:
                scans[fit_id] = rounds[fit_id].send(splits)
            except StopIteration:
                del rounds[fit_id]
                yield fit_id


class _CheckpointStore:
    """Stores each training checkpoint in its own directory, so an interrupted write leaves earlier ones intact."""

    def __init__(
        self, spark: SparkSession, path: str, ensemble: EnsembleBuilder, n_rows: int
    ):
        self._spark = spark
        self._folder = Location(spark, path)
        self._ensemble = ensemble
        self._identity = {
            "params": asdict(ensemble.params),
            "classes": list(ensemble.classes),
            "n_rows": n_rows,
            "edges": [
                [name, edges.tolist()]
                for name, edges in zip(ensemble.feature_names, ensemble.edges)
            ],
        }

    def save(self) -> None:
        checkpoint = self._folder / f"round-{self._ensemble.finished_rounds:08d}"
        nodes = self._ensemble.nodes()
        table = pa.table(
            {name: nodes[name].copy() for name in NODE_DTYPE.names}
            | {"position": np.arange(len(nodes))}
        )
        write_nodes(self._spark, table, checkpoint.path)
        (checkpoint / _PROGRESS_MANIFEST).create_json({"fit": self._identity})

    def restore(self) -> None:
        candidates = (self._folder / name for name in reversed(self._folder.names()))
        checkpoint = next(
            (
                candidate
                for candidate in candidates
                if (candidate / _PROGRESS_MANIFEST).exists()
            ),
            None,
        )
        if checkpoint is None:
            return
        manifest = (checkpoint / _PROGRESS_MANIFEST).read_json()
        if manifest["fit"] != self._identity:
            raise ValueError(
                f"{self._folder.path} holds the progress of a fit with other data or settings"
            )
        table = self._spark.read.parquet(checkpoint.path).toArrow().sort_by("position")
        nodes = np.zeros(table.num_rows, NODE_DTYPE)
        for name in NODE_DTYPE.names:
            nodes[name] = table[name].to_numpy()
        self._ensemble.restore(nodes)
