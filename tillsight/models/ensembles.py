"""Configurations of the three tree ensembles fitted by the jobs."""

from collections.abc import Sequence
from dataclasses import replace

from tillsight.models.boosting import Boosting
from tillsight.models.forest import Forest

Algorithm = Forest | Boosting

FOREST = Forest()
BOOSTING = Boosting()
STOCHASTIC_BOOSTING = Boosting(
    "stochastic_boosting",
    max_depth=4,
    min_lines_to_split=2,
    min_lines_per_leaf=1,
    line_fraction=0.9,
    feature_fraction=0.9,
)
ALGORITHMS = (FOREST, BOOSTING, STOCHASTIC_BOOSTING)


def configure_for_parallel_fit(
    algorithms: Sequence[Algorithm], fits_per_algorithm: int
) -> list[Algorithm]:
    """Configure the algorithms to share cores when each runs ``fits_per_algorithm`` concurrent fits.

    Task startup costs about as much as a boosting pass, so running more tasks than cores only slows every fit down.
    A single forest finishes before the boosted models even when limited to the cores they leave free.
    """
    num_boosting_fits = fits_per_algorithm * sum(
        isinstance(algorithm, Boosting) for algorithm in algorithms
    )
    deprioritize_forest = (
        num_boosting_fits > 0
        and fits_per_algorithm * len(algorithms) - num_boosting_fits == 1
    )
    return [
        (
            replace(algorithm, fits_at_once=max(1, num_boosting_fits))
            if isinstance(algorithm, Boosting)
            else replace(algorithm, gives_way=deprioritize_forest)
        )
        for algorithm in algorithms
    ]
