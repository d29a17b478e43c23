"""Broadcasting this package's objects to executors that have no copy of the package."""

import pickle

from pyspark import cloudpickle


class PickleByValue:
    """An object that travels with its class.

    Functions go to the executors by value, but a broadcast uses plain pickle, which only names a
    class. The attributes are still pickled plainly, so large ones aren't copied on the way.
    """

    def __reduce__(self) -> tuple:
        return object.__new__, (_ClassByValue(type(self)),), vars(self)


class _ClassByValue:
    def __init__(self, kind: type):
        self._kind = kind

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._kind),)
