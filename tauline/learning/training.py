"""Distributed training of many networks at once, using periodic model averaging.

In each Spark job, every shard of every unfinished model runs mini-batch Adam from that model's shared
state, and the results are summed. The new shared state is the mean over shards, weighted by row
count (McMahan et al., 2017). With a single shard this is ordinary sequential Adam.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, fields, replace

import numpy as np

from tauline.learning.arrays import Sums
from tauline.learning.local_training import Learner, LocalTraining, Task
from tauline.learning.network import Network, initial_parameters
from tauline.learning.shards import Shards
from tauline.storage.fingerprint import fingerprint
from tauline.storage.location import Location
from tauline.storage.tables import get_current_folder, is_published, publish_file

_CHECKPOINT_FILE = "fits.npz"


@dataclass(frozen=True)
class TrainingSettings:
    """Hidden layer sizes and training hyperparameters for a network.

    Training stops after ``epochs``, or after ``patience`` consecutive epochs without a strictly lower
    loss. Every epoch covers all rows, split into as few shards of about ``shard_rows`` rows as possible.

    Shards are averaged at epoch boundaries: first after about ``first_sync_steps``, since they diverge
    quickly early on, then at doubling intervals capped by ``max_sync_steps`` and ``max_epochs_per_sync``.
    Step counts assume a full shard, so the schedule does not depend on the dataset size.
    """

    hidden: tuple[int, ...] = (64, 16, 64)
    learning_rate: float = 0.001
    batch_size: int = 32
    epochs: int = 100
    patience: int = 10
    seed: int = 42
    shard_rows: int = 1024
    first_sync_steps: int = 800
    max_sync_steps: int = 4000
    max_epochs_per_sync: int = 20

    def __post_init__(self) -> None:
        counts = (
            self.batch_size,
            self.epochs,
            self.patience,
            self.shard_rows,
            self.max_epochs_per_sync,
        )
        if min(*self.hidden, *counts, self.learning_rate) <= 0:
            raise ValueError(f"All sizes, counts and rates must be positive: {self}")

    def sizes(self, task: Task) -> tuple[int, ...]:
        """Return the sizes of all layers, from input to output."""
        return (task.n_inputs, *self.hidden, task.n_outputs)

    def next_epochs(self, completed_epochs: int) -> range:
        """Return the 1-based epochs to run before the next averaging, or an empty range if none remain."""
        steps_per_epoch = math.ceil(self.shard_rows / self.batch_size)
        sync_steps = min(
            max(self.first_sync_steps, completed_epochs * steps_per_epoch),
            self.max_sync_steps,
        )
        n_epochs = min(max(1, sync_steps // steps_per_epoch), self.max_epochs_per_sync)
        return range(
            completed_epochs + 1, min(completed_epochs + n_epochs, self.epochs) + 1
        )


DEFAULT_TRAINING = TrainingSettings()


def _best_epoch(losses: np.ndarray) -> int:
    """Return the earliest 1-based epoch with the lowest loss, or 0 if no epoch has run."""
    return int(np.argmin(losses)) + 1 if len(losses) else 0


def _should_stop_early(losses: np.ndarray, patience: int) -> bool:
    return len(losses) - _best_epoch(losses) >= patience


def average_shards(sums: Sums, previous_losses: np.ndarray, patience: int) -> Sums:
    """Convert one model's sums over shards into updates to its :class:`TrainingState`.

    Epochs after an early stop are ignored, and parameters are included only for a new best epoch.
    """
    losses = previous_losses
    for loss in sums["losses"] / sums["batches"]:
        if not _should_stop_early(losses, patience):
            losses = np.append(losses, loss)
    n_rows = sums["rows"]
    updates = {"state": sums["state"] / n_rows, "steps": sums["steps"] / n_rows}
    if (best_index := _best_epoch(losses) - len(previous_losses) - 1) >= 0:
        updates["best_parameters"] = sums["parameters"][best_index] / n_rows
    return {
        **updates,
        "losses": losses,
        "n_rows": n_rows,
        "total_weight": sums["weight"],
    }


@dataclass(frozen=True, eq=False)
class TrainingState:
    """Training state of a single network.

    ``losses`` holds the mean batch loss of each completed epoch, and ``best_parameters`` the parameters
    after the earliest epoch with the lowest loss. Each epoch covers ``n_rows`` rows, whose target
    weights sum to ``total_weight``.
    """

    sizes: np.ndarray
    state: np.ndarray
    steps: int
    best_parameters: np.ndarray
    losses: np.ndarray
    n_rows: int = 0
    total_weight: float = 0.0

    @classmethod
    def start(cls, sizes: tuple[int, ...], seed: int, key: int = 0) -> TrainingState:
        """Create the initial state, with weights seeded by ``seed`` and ``key``."""
        parameters = initial_parameters(sizes, np.random.default_rng([seed, key]))
        state = np.stack(
            [parameters, np.zeros_like(parameters), np.zeros_like(parameters)]
        )
        return cls(
            np.array(sizes),
            state,
            steps=0,
            best_parameters=parameters,
            losses=np.empty(0),
        )

    @property
    def epochs(self) -> int:
        return len(self.losses)

    @property
    def best_epoch(self) -> int:
        return _best_epoch(self.losses)

    @property
    def best_loss(self) -> float:
        return float(self.losses.min())

    @property
    def network(self) -> Network:
        """The network from the best epoch."""
        return Network(tuple(self.sizes.tolist()), self.best_parameters)

    def advance(self, updates: Sums) -> TrainingState:
        """Return a new state with the ``updates`` from :func:`average_shards` applied."""
        if not np.isfinite(updates["losses"]).all():
            raise FloatingPointError(
                "Training diverged; lower the learning rate or check the inputs for extremes"
            )
        return replace(
            self,
            state=updates["state"].astype(np.float32),
            steps=round(float(updates["steps"])),
            best_parameters=updates.get("best_parameters", self.best_parameters).astype(
                np.float32
            ),
            losses=updates["losses"],
            n_rows=int(updates["n_rows"]),
            total_weight=float(updates["total_weight"]),
        )


def _save_checkpoint(models: Mapping[int, TrainingState], location: Location) -> None:
    arrays = {
        f"{key}_{field.name}": getattr(model, field.name)
        for key, model in models.items()
        for field in fields(TrainingState)
    }
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    publish_file(buffer.getvalue(), location, _CHECKPOINT_FILE)


def _load_checkpoint(
    keys: Iterable[int], location: Location
) -> dict[int, TrainingState]:
    arrays = np.load(
        io.BytesIO((get_current_folder(location) / _CHECKPOINT_FILE).read_bytes())
    )
    values = {
        name: array if array.ndim else array.item() for name, array in arrays.items()
    }
    return {
        key: TrainingState(
            *(values[f"{key}_{field.name}"] for field in fields(TrainingState))
        )
        for key in keys
    }


def _train_and_average(
    shards: Shards,
    local_training: LocalTraining,
    models: Mapping[int, TrainingState],
    patience: int,
) -> dict[int, TrainingState]:
    losses = {key: model.losses for key, model in models.items()}

    def average(key: int, sums: Sums) -> Sums:
        return average_shards(sums, losses[key], patience)

    # The sums include parameters for every epoch. With multiple models, averaging on the executors is worth a shuffle.
    if len(models) > 1:
        updates = shards.sum(local_training, finish=average)
    else:
        updates = {
            key: average(key, sums) for key, sums in shards.sum(local_training).items()
        }
    return {key: model.advance(updates[key]) for key, model in models.items()}


def train_networks(
    shards: Shards,
    dataset_ids: Mapping[int, int],
    task: Task,
    settings: TrainingSettings,
    checkpoint_dir: Location | None = None,
) -> dict[int, TrainingState]:
    """Train one network per key of ``dataset_ids``, on the packed dataset that the key maps to.

    Each network's initial weights are seeded by its key, and early stopping applies to each independently.
    If ``checkpoint_dir`` is set, the state is saved after every job. A later call with the same rows and
    settings resumes from that checkpoint and produces exactly the same result as an uninterrupted run.
    """
    sizes = settings.sizes(task)
    models = {
        key: TrainingState.start(sizes, settings.seed, key) for key in dataset_ids
    }
    if checkpoint_dir is not None:
        checkpoint_dir /= (
            f"{task.name}-{fingerprint(shards.table, dict(dataset_ids), settings)}"
        )
        if is_published(checkpoint_dir):
            models = _load_checkpoint(dataset_ids, checkpoint_dir)

    while True:
        active_models = {
            key: model
            for key, model in models.items()
            if not _should_stop_early(model.losses, settings.patience)
        }
        epochs = settings.next_epochs(max(model.epochs for model in models.values()))
        if not (active_models and epochs):
            return models
        learners = {
            key: Learner(dataset_ids[key], model.state, model.steps)
            for key, model in active_models.items()
        }
        local_training = LocalTraining(
            task,
            sizes,
            settings.learning_rate,
            settings.batch_size,
            settings.seed,
            epochs,
            learners,
        )
        models |= _train_and_average(
            shards, local_training, active_models, settings.patience
        )
        if checkpoint_dir is not None:
            _save_checkpoint(models, checkpoint_dir)


def train_network(
    shards: Shards,
    task: Task,
    settings: TrainingSettings,
    checkpoint_dir: Location | None = None,
) -> TrainingState:
    """Train a single network. See :func:`train_networks`."""
    return train_networks(shards, {0: 0}, task, settings, checkpoint_dir)[0]
