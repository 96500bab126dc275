"""Run a test module's Spark jobs concurrently. On data this small, each job uses only one core."""

from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor


def get_selected_params(request) -> list[dict]:
    """Return the parameters of the module's tests that are selected in this session."""
    items = (item for item in request.session.items if item.module is request.module)
    return [item.callspec.params for item in items if hasattr(item, "callspec")]


def prefetch_results(
    actions: Mapping[Hashable, Callable[[], object]], threads: int = 6
) -> Iterator[dict[Hashable, Future]]:
    """Submit all actions to a thread pool and yield their futures by key. Intended as a fixture body."""
    pool = ThreadPoolExecutor(threads)
    yield {key: pool.submit(action) for key, action in actions.items()}
    pool.shutdown(cancel_futures=True)
