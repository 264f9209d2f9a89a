"""Loading a source by name with string options.

Resolution order: the alias map first; then registered loaders by short name, whatever its case (when several
register the same short name, the one of this package wins if it is the only such one, otherwise
the name is ambiguous); then registered full names; then an importable `module.attribute` path, or
a module's `DefaultSource`; then the formats that Spark itself reads;
otherwise a clear error naming what was asked for. A loader is `fn(spark, options) -> DataFrame`;
an optional converter `fn(DataFrame) -> DataFrame` runs in the same call.
"""

from __future__ import annotations

import importlib
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from cellspark.sources.cells import scan_with_options
from cellspark.tables import RECORD_SCHEMA

Loader = Callable[[SparkSession, dict], DataFrame]
Converter = Callable[[DataFrame], DataFrame]


class LoaderNotFound(LookupError):
    """No loader matches the requested name."""


class AmbiguousLoader(LookupError):
    """Several loaders match the requested name."""


@dataclass(frozen=True)
class LoaderSpec:
    short_name: str
    full_name: str
    load: Loader
    internal: bool = False


def _load_cells(spark: SparkSession, options: dict) -> DataFrame:
    return scan_with_options(spark, options)


def _load_raw_records(spark: SparkSession, options: dict) -> DataFrame:
    """Records as delivered, stored at option `path`."""
    return spark.read.schema(RECORD_SCHEMA).parquet(options["path"])


CELL_SOURCE = LoaderSpec("cells", "cellspark.sources.cells", _load_cells, internal=True)

# Names by which the cell source is also known.
ALIASES = {"hbase": "cellspark.sources.cells"}

_REGISTRY: list[LoaderSpec] = [CELL_SOURCE]


def register(spec: LoaderSpec) -> None:
    """Make a loader known by its short and full name."""
    _REGISTRY.append(spec)


def registered() -> list[LoaderSpec]:
    return list(_REGISTRY)


def lookup(name: str) -> Loader:
    """Resolve `name` to a loader function."""
    target = ALIASES.get(name.lower(), name)
    by_short = [s for s in _REGISTRY if s.short_name.lower() == target.lower()]
    if len(by_short) == 1:
        return by_short[0].load
    if len(by_short) > 1:
        internal = [s for s in by_short if s.internal]
        if len(internal) == 1:
            return internal[0].load
        raise AmbiguousLoader(
            f"several loaders are registered as {name!r}: " + ", ".join(sorted(s.full_name for s in by_short))
        )
    by_full = [s for s in _REGISTRY if s.full_name == target]
    if len(by_full) == 1:
        return by_full[0].load
    if len(by_full) > 1:
        raise AmbiguousLoader(f"several loaders are registered under the full name {name!r}")
    for path in (target, f"{target}.DefaultSource"):
        module_name, _, attr = path.rpartition(".")
        if not module_name:
            continue
        try:
            fn = getattr(importlib.import_module(module_name), attr)
        except (ImportError, AttributeError):
            fn = None
        if callable(fn):
            return fn
    raise LoaderNotFound(f"no loader found for {name!r}: not an alias, a registered name or a loadable name")


def load(spark: SparkSession, name: str, options: dict[str, str], converter: Converter | None = None) -> DataFrame:
    """Load source `name` with string options, then apply `converter` if given."""
    try:
        loader = lookup(name)
    except LoaderNotFound as missing:
        try:
            df = spark.read.format(name).options(**options).load()
        except (PySparkException, Py4JJavaError) as e:
            raise (missing if "DATA_SOURCE_NOT_FOUND" in str(e) else e) from None
    else:
        df = loader(spark, dict(options))
    return df if converter is None else df.transform(converter)
