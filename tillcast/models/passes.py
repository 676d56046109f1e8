"""Training loop in which all active models share each Spark pass over the data."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Generic, Protocol, TypeVar

from tillcast.models.progress import CheckpointStore, State
from tillcast.models.shards import EnsembleMember
from tillcast.models.stopping import LearningCurve


class Learner(Protocol):
    """A model being trained."""

    curve: LearningCurve

    def absorb(self, *sums: object) -> None:
        """Update the model with the aggregated results of one pass."""

    def state(self) -> State:
        """Return the state needed to resume from the last recorded step."""

    def restore(self, state: State) -> None:
        """Restore the model from a saved :meth:`state`."""


Kind = TypeVar("Kind", bound=Learner)


class TrainingLoop(Generic[Kind]):
    """Train models in shared passes, each until it meets its own stopping criterion.

    Models can be added between passes and neither block nor affect each other. With ``checkpoint_store``, a model
    resumes from its latest checkpoint, and one that has already finished is removed without running a pass.
    """

    def __init__(
        self,
        run_pass: Callable[
            [Mapping[EnsembleMember, Kind]], Mapping[EnsembleMember, tuple]
        ],
        checkpoint_store: CheckpointStore | None = None,
    ):
        self._run_pass = run_pass
        self._progress = checkpoint_store
        self._active: dict[EnsembleMember, Kind] = {}
        self.learners: dict[EnsembleMember, Kind] = {}
        self.resumed_after: dict[EnsembleMember, int] = {}
        self.passes = 0

    def join(self, member: EnsembleMember, learner: Kind) -> None:
        """Add a model to the loop, starting with the next pass."""
        if member in self.learners:
            raise ValueError(f"{member} has joined before")
        if self._progress and (state := self._progress.take(member)):
            learner.restore(state)
            if not learner.curve.is_over:
                self.resumed_after[member] = learner.curve.steps
        self.learners[member] = self._active[member] = learner

    def run(self) -> Iterator[list[EnsembleMember]]:
        """Train all models, yielding the newly finished ones between passes. The caller may add more at each yield."""
        while self._active:
            if not any(learner.curve.is_over for learner in self._active.values()):
                self._advance()
            finished = [
                member
                for member, learner in self._active.items()
                if learner.curve.is_over
            ]
            for member in finished:
                del self._active[member]
            yield finished

    def finish(self) -> None:
        """Train until all models have finished."""
        for _ in self.run():
            pass

    def _advance(self) -> None:
        for member, sums in self._run_pass(self._active).items():
            self._active[member].absorb(*sums)
        self.passes += 1
        if self._progress:
            self._progress.note(self._active)
