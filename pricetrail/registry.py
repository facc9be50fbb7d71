"""Registry of all queries by name. Each query takes a SparkSession and a folder of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pricetrail.analysis import queries as analysis
from pricetrail.models import queries as models
from pricetrail.plans import queries as plans
from pricetrail.quality import queries as quality
from pricetrail.releases import queries as releases
from pricetrail.serving import queries as serving
from pricetrail.staging import queries as staging
from pricetrail.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        plans,
        staging,
        models,
        quality,
        serving,
        releases,
        analysis,
        streaming,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
