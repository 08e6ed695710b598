"""Check that task code can be unpickled on executors without this package installed."""

import importlib
import inspect
import pkgutil
import subprocess
import sys

from pyspark import cloudpickle

from quartermill import llm

# These modules plan jobs on the driver and depend on helpers from the rest of the library.
DRIVER_MODULES = {"cli", "corpus", "queries", "shuffles"}


def find_executor_code():
    """Yield all classes, plus functions that take batches or arrays rather than DataFrames."""
    for name in {
        info.name for info in pkgutil.iter_modules(llm.__path__)
    } - DRIVER_MODULES:
        module = importlib.import_module(f"{llm.__name__}.{name}")
        for member in vars(module).values():
            if getattr(member, "__module__", None) == module.__name__:
                if inspect.isclass(member) or "pyspark" not in str(
                    member.__annotations__
                ):
                    yield member


def test_executor_code_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['quartermill'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(list(find_executor_code()))
    subprocess.run([sys.executable, "-c", script], input=pickled, check=True)
